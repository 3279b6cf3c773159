"""Sex code normalisation for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rtrim, upper, when

from placetally.functions.columns import ColumnOrName, as_column
from placetally.settings import KNOWN_SEXES, UNKNOWN_SEX, UNKNOWN_SEX_CODES


def recode_sex(raw_code: ColumnOrName) -> Column:
    """Upper-case the code and map "not known" codes to Unknown. Keep nulls and unexpected codes."""
    code = upper(rtrim(raw_code))
    return when(code.isin(*UNKNOWN_SEX_CODES), UNKNOWN_SEX).otherwise(code)


def known_sex_or_null(recoded: ColumnOrName) -> Column:
    """Return F or M, or null for any other value."""
    recoded = as_column(recoded)
    return when(recoded.isin(*KNOWN_SEXES), recoded)


def sex_or_unknown(recoded: ColumnOrName) -> Column:
    """Return F, M or Unknown, for tables that must count everyone in one of these categories."""
    return coalesce(known_sex_or_null(recoded), lit(UNKNOWN_SEX))
