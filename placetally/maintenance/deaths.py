"""A stored copy of the register, enriched with death notices from a secondary source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from placetally.functions.columns import is_true
from placetally.operators.totals import count_by
from placetally.plans.cohort import summarise_death_notices
from placetally.sources.folders import output_folder
from placetally.sources.register import Register, Source
from placetally.sources.versioned import VersionedTable

_PEOPLE_SCHEMA = """
    pmi_id bigint, sex string, date_of_birth date, date_of_death date,
    death_source string, dates_conflict boolean, has_undated_notice boolean
"""
_QUARANTINE_SCHEMA = "pmi_id bigint, date_of_death date, copies bigint"
_NOTICE_COLUMNS = ["pmi_id", "date_of_death"]


class DeathRegister:
    """A ``people`` table with reconciled death dates and a ``quarantine`` of unmatched notices."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.people = VersionedTable(
            spark, f"{folder}/people", ["pmi_id"], _PEOPLE_SCHEMA
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", _NOTICE_COLUMNS, _QUARANTINE_SCHEMA
        )

    def start(self, persons: DataFrame) -> None:
        """Overwrite the ``people`` table from the register, with no notices applied."""
        audit_columns = {
            "death_source": when(col("date_of_death").isNotNull(), "register"),
            "dates_conflict": lit(False),
            "has_undated_notice": lit(False),
        }
        self.people.replace(persons.withColumns(audit_columns))

    def merge(self, notices: DataFrame) -> None:
        """Merge death notices. The merge is idempotent and independent of order and batching.

        The register's death date takes precedence; otherwise the earliest notice date is used.
        """
        people = self.people.read()
        unmatched_df = count_by(notices, _NOTICE_COLUMNS, "copies").join(
            people, "pmi_id", "left_anti"
        )
        self.quarantine.upsert(unmatched_df)

        earliest_date = least("date_of_death", "first_date")
        latest_date = greatest("date_of_death", "last_date")
        is_from_register = col("death_source") == "register"
        updated_columns = {
            "date_of_death": when(is_from_register, col("date_of_death")).otherwise(
                earliest_date
            ),
            "death_source": coalesce(
                "death_source", when(earliest_date.isNotNull(), "mortality")
            ),
            "dates_conflict": col("dates_conflict")
            | is_true(earliest_date != latest_date),
            "has_undated_notice": col("has_undated_notice") | col("any_undated"),
        }
        self.people.upsert(
            people.join(summarise_death_notices(notices), "pmi_id").withColumns(
                updated_columns
            )
        )


def register_death_merge(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Fill the register's missing death dates from the notices, and flag conflicts."""
    register = Register.of(spark, source)
    death_register = DeathRegister(
        spark, output_folder(spark, out_dir, "death_register")
    )
    death_register.start(register.persons)
    death_register.merge(register.mortality)
    return death_register.people.read()
