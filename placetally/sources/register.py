"""The register: five source tables and three manually maintained lookup tables, loaded lazily."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, cached_property, lru_cache, partial

from pyspark.sql import DataFrame, Row, SparkSession

from placetally.sources.folders import get_first_file_fingerprint
from placetally.sources.lists import (
    MAX_LOOKUP_ROWS,
    AddressRule,
    NameFix,
    collect_lookup_rows,
)
from placetally.sources.schemas import SCHEMAS, is_convertible, find_schema_mismatches

# Loads a table by name, including any undeclared columns.
TableOpener = Callable[[str], DataFrame]


class SchemaError(ValueError):
    """Raised when a source table is missing a column or has a column of the wrong type."""


class Register:
    """The input tables for every job, each projected to its declared columns.

    Schemas are validated on first use, because a missing column would otherwise be read as null
    and silently corrupt the counts. Name fixes and address rules are compiled into expressions,
    so lookup tables with more than ``max_list_rows`` rows are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        opener: TableOpener,
        max_list_rows: int = MAX_LOOKUP_ROWS,
    ) -> None:
        self.spark = spark
        self.max_list_rows = max_list_rows
        self._opener = cache(opener)
        self._checked: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Register":
        """Return ``source`` if it is already a register, otherwise load one from that folder."""
        return (
            source if isinstance(source, Register) else cls.from_folder(spark, source)
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, max_list_rows: int = MAX_LOOKUP_ROWS
    ) -> "Register":
        """Create a register from ``<folder>/<table>.parquet`` files or directories."""
        return cls(spark, partial(_open_parquet, spark, folder), max_list_rows)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        names: Mapping[str, str],
        max_list_rows: int = MAX_LOOKUP_ROWS,
    ) -> "Register":
        """Create a register from catalog tables, which may be in different databases.

        ``names`` maps register table names to catalog table names where they differ. Column
        matching ignores case and underscores. Compatible integer, boolean, date and timestamp
        columns are cast to the declared types.
        """
        _validate_table_names(names)

        def open_table(name: str) -> DataFrame:
            df = spark.table(names.get(name, name))
            declared_names = {_plain(column): column for column in SCHEMAS[name].names}
            df = df.toDF(
                *(declared_names.get(_plain(column), column) for column in df.columns)
            )
            actual_types = dict(df.dtypes)
            return df.withColumns(
                {
                    field.name: df[field.name].cast(field.dataType)
                    for field in SCHEMAS[name]
                    if is_convertible(actual_types.get(field.name), field.dataType)
                }
            )

        return cls(spark, open_table, max_list_rows)

    def with_tables(self, **overrides: DataFrame) -> "Register":
        """Return a copy of this register with the given tables overridden."""
        _validate_table_names(overrides)

        def open_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self._opener(name)

        return Register(self.spark, open_table, self.max_list_rows)

    def table(self, name: str) -> DataFrame:
        if name not in self._checked:
            self.check_schemas([name])
            df = self._opener(name)
            declared_cols = SCHEMAS[name].names
            self._checked[name] = (
                df if df.columns == declared_cols else df.select(*declared_cols)
            )
        return self._checked[name]

    def check_schemas(self, table_names: Iterable[str]) -> None:
        """Validate table schemas, raising a ``SchemaError`` that lists all mismatches."""
        mismatches = [
            mismatch
            for name in table_names
            for mismatch in find_schema_mismatches(name, self._opener(name).schema)
        ]
        if mismatches:
            raise SchemaError("; ".join(mismatches))

    @property
    def persons(self) -> DataFrame:
        return self.table("persons")

    @property
    def mortality(self) -> DataFrame:
        return self.table("mortality")

    @property
    def addresses(self) -> DataFrame:
        return self.table("addresses")

    @property
    def geocodes(self) -> DataFrame:
        return self.table("geocodes")

    @property
    def postal_map(self) -> DataFrame:
        return self.table("postal_map")

    @cached_property
    def places(self) -> DataFrame:
        """The official place hierarchy, as ``row_id``, ``district`` and ``subdistrict``."""
        return self.table("place_hierarchy").toDF("row_id", "district", "subdistrict")

    @cached_property
    def name_fixes(self) -> list[NameFix]:
        return [NameFix(*row) for row in self._list("name_fixes")]

    @cached_property
    def address_rules(self) -> list[AddressRule]:
        return [AddressRule(*row) for row in self._list("address_rules")]

    def _list(self, name: str) -> list[Row]:
        return collect_lookup_rows(self.table(name), name, self.max_list_rows)


# Job input: a register or the path to its folder.
Source = Register | str


def _open_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the inferred schema on a mismatch."""
    location = f"{folder}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(location)
    fingerprint = get_first_file_fingerprint(df)
    if fingerprint is None or _matches_declared_schema(
        spark, location, name, fingerprint
    ):
        return df
    return spark.read.parquet(location)


@lru_cache(maxsize=256)
def _matches_declared_schema(
    spark: SparkSession, location: str, name: str, stamp: str
) -> bool:
    """Return whether the Parquet schema matches the declared schema.

    Schema inference triggers a Spark job, so results are cached by file fingerprint (``stamp``).
    """
    return not find_schema_mismatches(name, spark.read.parquet(location).schema)


def _validate_table_names(table_names: Iterable[str]) -> None:
    if unknown := set(table_names) - SCHEMAS.keys():
        raise KeyError(f"not tables of the register: {sorted(unknown)}")


def _plain(column: str) -> str:
    return column.lower().replace("_", "")
