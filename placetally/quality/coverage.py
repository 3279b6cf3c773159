"""Coverage and freshness checks for the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from placetally.functions.text import match_key
from placetally.operators.rows import union_all
from placetally.plans.history import get_people_with_address
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN, PERSON_TABLES


def presence_by_id(register: Register) -> DataFrame:
    """Return each ID with an ``in_<table>`` flag per source, using one shuffle and no joins."""
    source_ids = union_all(
        *(
            register.table(table).select("pmi_id", lit(table).alias("source"))
            for table in PERSON_TABLES
        )
    )
    flags = [
        bool_or(col("source") == table).alias(f"in_{table}") for table in PERSON_TABLES
    ]
    return source_ids.filter(col("pmi_id").isNotNull()).groupBy("pmi_id").agg(*flags)


def find_stale_geocodes(people: DataFrame) -> DataFrame:
    """Find people whose ``geocode`` is missing, predates ``address`` or differs in postal code."""
    address = col("address")
    geocode = col("geocode")
    address_is_newer = (address[DATE_ADDED_COLUMN] > geocode[DATE_ADDED_COLUMN]) | (
        address[DATE_ADDED_COLUMN].isNotNull() & geocode[DATE_ADDED_COLUMN].isNull()
    )
    reason = (
        when(geocode.isNull(), "never_geocoded")
        .when(address_is_newer, "address_newer")
        .when(
            match_key("geocode.postal_code") != match_key("address.postal_code"),
            "code_differs",
        )
    )
    return people.select(
        "pmi_id",
        reason.alias("reason"),
        "address.postal_code",
        address[DATE_ADDED_COLUMN].alias("address_added"),
        geocode[DATE_ADDED_COLUMN].alias("geocode_added"),
    ).filter(col("reason").isNotNull())


def source_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Find people missing an address or geocode, and orphaned IDs in the history tables."""
    presence = presence_by_id(Register.of(spark, source))
    return presence.filter("NOT (in_persons AND in_addresses AND in_geocodes)")


def geocoding_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """List the people whose current address has yet to be geocoded, with the reason."""
    return find_stale_geocodes(get_people_with_address(Register.of(spark, source)))
