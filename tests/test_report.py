"""Test the report job against hand-computed results. All person records are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from placetally.plans.location import ASSIGNED_COLUMNS, assign_cohort_places
from placetally.plans.report import (
    build_report,
    population_report,
    publish_to_catalog,
    refresh_report,
)
from placetally.presets import WESTERN_CAPE
from placetally.settings import REPORTING_DATE, AgeRange
from placetally.sources.register import Register
from tests.messy import generate_messy_tables
from tests.support import (
    address,
    day,
    get_expected_rows,
    geocode,
    person,
    collect_sorted_rows,
    write_register,
)

UNKNOWN = ("Unknown District", "Unknown Subdistrict", "no_address")
OUTSIDE = ("Outside Province", "Outside Province", "outside")
GEORGE = ("Garden Route", "George", "resolved")
SOUTHERN = ("Cape Town", "Southern", "resolved")

PERSONS = [
    person(1, "M"),
    person(2, born="2008-02-29"),
    person(3, "M", born="2004-03-01"),
    person(4, born="2004-02-28"),
    person(5, born="2023-02-28"),
    person(6, born="2023-03-01"),
    person(7, born=None),
    person(8, died="2030-01-01"),
    *(person(n) for n in (9, 10, *range(15, 24), 25, 26, 27)),
    *(
        person(n, sex)
        for n, sex in [(11, "I"), (12, ""), (13, "U"), (14, None), (28, "m")]
    ),
    person(24, "M", born="2021-01-01"),
]
MORTALITY = [(9, day("2020-05-01")), (10, day("2020-05-01")), (10, None)]
ADDRESSES = [
    address(11),
    address(12, code="0002"),
    address(13, code="0003"),
    address(15, "Old Rd", "0002", "2020-01-01"),
    address(15, "Current Rd", "0001", "2021-01-01"),
    address(15, "Inactive Rd", "0003", "2022-01-01", active=0),
    address(15, "No Code Rd", None, "2022-06-01"),
    address(15, "Undated Rd", "0003", None),
    address(16),
    address(19, "XXX", "9999", line3="Khayelitsha"),
    address(20, "XXX"),
    address(21, None, "9999", line3="Phillipi (MIT) (KLI)"),
    address(22, None, "9999", line3="Khayelitsha (KLI)"),
    address(23, None, "9999", line4="Clanwilliam"),
    address(24, code="9999"),
    address(25, None, None, line3="Khayelitsha"),
]
GEOCODES = [
    geocode(1, "George Local Municipality", district="Eden District Municipality"),
    geocode(2, "GEORGE"),
    *(geocode(n, "George") for n in (3, 5, 14, 28)),
    geocode(15, None, "2022-01-01", district=None, code="0002"),
    geocode(16, "Nowhere"),
    geocode(17, "George", district=None, code="0001"),
    geocode(18, "Browns Farm, Cross Roads, Philippi, Nyanga and Guguletu"),
    geocode(26, "Nowhere"),
    geocode(27, "Western", district="Elsewhere"),
    geocode(28, "Knysna", "2020-01-01"),
    geocode(28, "Bitou", "2022-01-01", district=None),
]
POSTAL_MAP = [
    ("0001", "Beta", "Cape Town Metro", "Cape Town Southern Health sub-District"),
    (
        "0002",
        "Gamma",
        "Cape Winelands District Municipality",
        "Drakenstein Local Municipality",
    ),
    ("0002", "Delta", "West Coast District Municipality", "Swartland Municipality"),
    ("0003", "Epsilon", "Cape Town Metro", "Western"),
    ("0003", "Zeta", "Cape Town Metro", "Eastern"),
]
EXPECTED_OUTCOMES = {
    "a removed title leaves a space that does not count": (1, "M", 10, *GEORGE),
    "a leap-day birthday falls on the 28th": (2, "F", 15, *GEORGE),
    "the last day of being 18": (3, "M", 18, *GEORGE),
    "born on the run date": (5, "F", 0, *GEORGE),
    "an undated notice leaves the death in doubt": (10, "F", 10, *UNKNOWN),
    "the postal map stands in for a geocode": (11, "Unknown", 10, *SOUTHERN),
    "the greatest district wins": (
        12,
        "Unknown",
        10,
        "West Coast",
        "Swartland",
        "resolved",
    ),
    "then the smallest subdistrict": (
        13,
        "Unknown",
        10,
        "Cape Town",
        "Eastern",
        "resolved",
    ),
    "a null sex stays null": (14, None, 10, *GEORGE),
    "unusable newer addresses hide nothing": (15, "F", 10, *SOUTHERN),
    "any geocoded district bars the fallback": (16, "F", 10, *OUTSIDE),
    "the own candidate competes with the map's": (17, "F", 10, *GEORGE),
    "an alias is renamed": (18, "F", 10, "Cape Town", "Mitchells Plain", "resolved"),
    "the placeholder comes before the rules": (19, "F", 10, *UNKNOWN),
    "the placeholder does not matter once resolved": (20, "F", 10, *SOUTHERN),
    "an overwriting rule beats an earlier one": (
        21,
        "F",
        10,
        "Cape Town",
        "Mitchells Plain",
        "rule",
    ),
    "otherwise the earlier rule wins": (
        22,
        "F",
        10,
        "Cape Town",
        "Klipfontein",
        "rule",
    ),
    "a rule may search the fourth line": (
        23,
        "F",
        10,
        "West Coast",
        "Cederberg",
        "rule",
    ),
    "null lines lose nobody": (24, "M", 2, *OUTSIDE),
    "an address without a code is never read": (25, "F", 10, *UNKNOWN),
    "geocoded elsewhere without a code": (26, "F", 10, *UNKNOWN),
    "only the subdistrict is matched": (
        27,
        "F",
        10,
        "Cape Town",
        "Western",
        "resolved",
    ),
    "an unusable newer geocode hides nothing": (28, "M", 10, *GEORGE),
}


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    data_dir = write_register(
        tmp_path_factory.mktemp("by_hand"),
        persons=PERSONS,
        mortality=MORTALITY,
        addresses=ADDRESSES,
        geocodes=GEOCODES,
        postal_map=POSTAL_MAP,
    )
    return Register.from_folder(spark, data_dir).with_tables(
        **WESTERN_CAPE.tables(spark)
    )


@pytest.fixture(scope="module")
def assigned(register):
    return {
        row[0]: row
        for row in collect_sorted_rows(
            assign_cohort_places(register, REPORTING_DATE).select(*ASSIGNED_COLUMNS)
        )
    }


@pytest.fixture(scope="module")
def report(register):
    return collect_sorted_rows(build_report(register, REPORTING_DATE))


@pytest.mark.parametrize("case", EXPECTED_OUTCOMES)
def test_location_assignment(assigned, case):
    assert assigned[EXPECTED_OUTCOMES[case][0]] == EXPECTED_OUTCOMES[case]


def test_cohort_excludes_deceased_and_age_ineligible_persons(assigned):
    assert {row[0] for row in PERSONS} - assigned.keys() == {4, 6, 7, 8, 9}


def test_ages_sort_as_strings_and_null_sex_sorts_first(report):
    assert [(row[0], *row[3:]) for row in report if row[2] == "George"] == [
        (7, "F", "0", 1),
        (8, None, "10", 1),
        (9, "F", "10", 1),
        (10, "M", "10", 2),
        (11, "F", "15", 1),
        (12, "M", "18", 1),
    ]


def test_sections_and_totals(report):
    assert [(row[0], row[1], *row[3:]) for row in report[12:]] == [
        (13, "Unknown District", "F", "10", 4),
        (14, "West Coast", "F", "10", 1),
        (15, "West Coast", "Unknown", "10", 1),
        (16, "Province Total", "F", "0 - 18", 14),
        (17, "Province Total", "M", "0 - 18", 3),
        (18, "Province Total", "Unknown", "0 - 18", 3),
        (19, "Outside Province", "F", "10", 1),
        (20, "Outside Province", "M", "2", 1),
        (21, "Outside Province  Total", "F", "0 - 18", 1),
        (22, "Outside Province  Total", "M", "0 - 18", 1),
        (23, "Outside Province  Total", "Unknown", "0 - 18", 0),
        (24, "Grand Total", "F", "0 - 18", 15),
        (25, "Grand Total", "M", "0 - 18", 4),
        (26, "Grand Total", "Unknown", "0 - 18", 3),
    ]


def test_report_is_unaffected_by_input_order_and_duplicates(spark, messy_dir, tmp_path):
    shuffle = random.Random(2).sample
    tables = {
        name: rows * (1 if name == "persons" else 2)
        for name, rows in generate_messy_tables(1).items()
    }
    data_dir = write_register(
        tmp_path, **{n: shuffle(rows, len(rows)) for n, rows in tables.items()}
    )
    assert collect_sorted_rows(population_report(spark, data_dir)) == get_expected_rows(
        "population_report", messy_dir
    )


def test_rerun_overwrites_table_and_interrupted_run_output(
    register, report, messy, tmp_path
):
    refresh_report(messy, str(tmp_path), REPORTING_DATE)
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    assert (
        collect_sorted_rows(refresh_report(register, str(tmp_path), REPORTING_DATE))
        == report
    )


def test_varchar_overflow_fails_and_preserves_existing_table(
    spark, register, report, table, tmp_path
):
    refresh_report(register, str(tmp_path), REPORTING_DATE)
    invalid_register = register.with_tables(
        persons=table([person(1, "NOT RECORDED")], "persons")
    )
    with pytest.raises(Exception, match=r"sex does not fit varchar\(10\)"):
        refresh_report(invalid_register, str(tmp_path), REPORTING_DATE)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == report


def test_run_date_defaults_to_today_and_age_range_is_configurable(register, table):
    newborn_register = register.with_tables(
        persons=table([(1, "F", date.today(), None)], "persons")
    )
    rows = collect_sorted_rows(build_report(newborn_register, ages=AgeRange(0, 4)))
    assert rows[0] == (1, "Garden Route", "George", "F", "0", 1)
    assert rows[1] == (2, "Province Total", "Province Total", "F", "0 - 4", 1)


def test_catalog_source_and_sink_with_alternate_names_and_types(
    spark, register, report
):
    for name in ("persons", "mortality", "geocodes", "postal_map"):
        register.table(name).createOrReplaceTempView(name)
    column_renames = {f"address_line{n}": f"AddressLine{n}" for n in range(1, 5)}
    column_casts = {
        "pmi_id": col("pmi_id").cast("int"),
        "is_active": col("is_active") == 1,
    }
    register.addresses.withColumnsRenamed(column_renames).withColumns(
        column_casts
    ).write.saveAsTable("history")
    catalog_register = Register.from_catalog(spark, {"addresses": "default.history"})
    report_df = build_report(
        catalog_register.with_tables(**WESTERN_CAPE.tables(spark)), REPORTING_DATE
    )

    publish_to_catalog(report_df.limit(3), "default.children")
    assert (
        collect_sorted_rows(publish_to_catalog(report_df, "default.children")) == report
    )
