"""Person-level train/test split."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
HOLDOUT_MODULUS = 5


def holdout_split() -> Column:
    """Assign ``TEST`` or ``TRAIN`` by id, so each person stays in the same split across runs."""
    return when(col("pmi_id") % HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)
