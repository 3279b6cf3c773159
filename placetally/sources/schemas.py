"""Declared schemas of the register's tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE_ADDED_COLUMN = "date_added_to_table"
# The tables that are keyed by person and grow with the register.
PERSON_TABLES = ("persons", "mortality", "addresses", "geocodes")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "persons": _build_schema(
        pmi_id=LongType(),
        sex=StringType(),
        date_of_birth=DateType(),
        date_of_death=DateType(),
    ),
    "mortality": _build_schema(pmi_id=LongType(), date_of_death=DateType()),
    "addresses": _build_schema(
        pmi_id=LongType(),
        address_line1=StringType(),
        address_line2=StringType(),
        address_line3=StringType(),
        address_line4=StringType(),
        postal_code=StringType(),
        is_active=IntegerType(),
        date_added_to_table=TimestampNTZType(),
    ),
    "geocodes": _build_schema(
        pmi_id=LongType(),
        postal_code=StringType(),
        suburb_id=LongType(),
        suburb=StringType(),
        district=StringType(),
        subdistrict=StringType(),
        date_added_to_table=TimestampNTZType(),
    ),
    "postal_map": _build_schema(
        postal_code=StringType(),
        suburb=StringType(),
        district=StringType(),
        subdistrict=StringType(),
    ),
    "place_hierarchy": _build_schema(
        row_id=LongType(), district_map=StringType(), subdistrict_map=StringType()
    ),
    "name_fixes": _build_schema(
        fix_id=LongType(),
        place_level=StringType(),
        fix_kind=StringType(),
        find_text=StringType(),
        new_text=StringType(),
    ),
    "address_rules": _build_schema(
        rule_id=LongType(),
        line_numbers=ArrayType(IntegerType()),
        needles=ArrayType(StringType()),
        district=StringType(),
        subdistrict=StringType(),
        overwrites=BooleanType(),
    ),
    "clinic_persons": _build_schema(
        pmi_id=LongType(), sex=StringType(), date_of_birth=DateType()
    ),
    "birth_certificates": _build_schema(pmi_id=LongType(), certificate_no=LongType()),
}
SCHEMAS["clinic_addresses"] = SCHEMAS["addresses"]


def is_convertible(source_type: str | None, target_type: DataType) -> bool:
    """Return whether casting ``source_type`` to ``target_type`` is a supported conversion."""
    datetime_types = ("date", "timestamp", "timestamp_ntz")
    compatible_types = {
        "bigint": ("tinyint", "smallint", "int"),
        "int": ("boolean", "tinyint", "smallint", "bigint"),
        "date": datetime_types,
        "timestamp_ntz": datetime_types,
    }
    return source_type in compatible_types.get(target_type.simpleString(), ())


def find_schema_mismatches(table_name: str, actual_schema: StructType) -> list[str]:
    """Return a message for each missing or mistyped column. Extra columns are ignored."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = []
    for field in SCHEMAS[table_name]:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            mismatches.append(f"{table_name} lacks the column {field.name}")
        elif actual != expected:
            mismatches.append(
                f"{table_name}.{field.name} is {actual}, expected {expected}"
            )
    return mismatches
