"""Test audited publishing, catalog table writes and lookup revision trials."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from placetally.cli import main
from placetally.maintenance import publishing
from placetally.maintenance.publishing import AuditedPublisher
from placetally.plans.location import assign_location
from placetally.plans.report import refresh_report
from placetally.quality.audit import ReconciliationError
from placetally.quality.revisions import lookup_revision_trial
from placetally.settings import REPORTING_DATE
from placetally.sources.register import Register, SchemaError
from placetally.sources.sinks import overwrite_catalog_table
from tests.support import (
    address,
    assert_same_rows,
    get_expected_rows,
    geocode,
    person,
    collect_sorted_rows,
    write_register,
    write_table,
)


def test_report_and_audit_log_stay_consistent(
    spark, messy, messy_dir, table, tmp_path, monkeypatch
):
    publisher = AuditedPublisher(spark, str(tmp_path))
    register_without_persons = messy.with_tables(persons=table([], "persons"))
    expected_report = get_expected_rows("population_report", messy_dir)
    publisher.publish(register_without_persons, REPORTING_DATE)
    assert (
        collect_sorted_rows(publisher.publish(messy, REPORTING_DATE)) == expected_report
    )

    original_count_routes = publishing.count_routes
    monkeypatch.setattr(
        publishing,
        "count_routes",
        lambda cells_df: original_count_routes(cells_df).withColumn("people", lit(1)),
    )
    with pytest.raises(ReconciliationError, match="counts 0 of 1"):
        publisher.publish(register_without_persons, date(2024, 1, 1))

    assert collect_sorted_rows(publisher.report()) == expected_report
    cohort_size = len(get_expected_rows("living_cohort", messy_dir))
    expected_routes = get_expected_rows("route_audit", messy_dir)
    expected_log = [
        (REPORTING_DATE, *row, len(expected_report), cohort_size)
        for row in expected_routes
    ]
    assert_same_rows(collect_sorted_rows(publisher.log()), expected_log)


def test_catalog_overwrite_matches_columns_by_name_and_preserves_table_on_error(
    spark, table
):
    spark.sql("""
        CREATE TABLE target (note STRING, N TINYINT, state STRING DEFAULT 'draft', code VARCHAR(2))
        USING parquet
    """)

    def publish(row, schema="code string, n bigint"):
        return collect_sorted_rows(
            overwrite_catalog_table(table([row], schema), "target")
        )

    publish(("a", 1))
    assert publish(("b", 2)) == [(None, 2, "draft", "b")]
    with pytest.raises(Exception, match=r"code does not fit varchar\(2\)"):
        publish(("abc", 1))
    with pytest.raises(Exception, match="n does not fit tinyint"):
        publish(("a", 300))
    with pytest.raises(ValueError, match="lacks the columns"):
        publish(("a", 1), "code string, other bigint")
    assert collect_sorted_rows(spark.table("target")) == [(None, 2, "draft", "b")]


def test_job_runs_on_catalog_tables_with_preset(spark, table):
    sources = {
        "persons": [person(1), person(2), person(3)],
        "mortality": [],
        "addresses": [address(2, line3="Somewhere (KHA)")],
        "geocodes": [geocode(1, "George Local Municipality")],
        "postal_map": [],
    }
    spark.sql("CREATE DATABASE clinic")
    for name, rows in sources.items():
        table(rows, name).write.saveAsTable(f"clinic.raw_{name}")
    command = ["run", "route_audit", "--preset=western-cape", "--run-date=2023-02-28"]
    command += [
        *(f"--table={name}=clinic.raw_{name}" for name in sources),
        "--to-table=routes",
    ]
    main(command)

    wrong_type_df = table([], "geocodes").withColumn("postal_code", lit(1))
    wrong_type_df.write.saveAsTable("clinic.raw_geocodes", mode="overwrite")
    with pytest.raises(SchemaError, match="postal_code is int"):
        main(command)
    counts_by_bucket = {
        bucket: count for bucket, count, _ in collect_sorted_rows(spark.table("routes"))
    }
    assert [
        counts_by_bucket[name] for name in ("cohort", "resolved", "rule", "no_address")
    ] == [3, 1, 1, 1]


def test_missing_column_fails_every_entry_point_and_preserves_report(spark, tmp_path):
    data_dir = write_register(tmp_path / "data", persons=[person(1)])
    report_path = str(tmp_path / "report")
    published_rows = collect_sorted_rows(
        refresh_report(Register.from_folder(spark, data_dir), report_path)
    )
    write_table(tmp_path / "data/addresses.parquet", "geocodes", [])
    write_table(tmp_path / "inbox/addresses/1.parquet", "geocodes", [])
    (tmp_path / "inbox/geocodes").mkdir()
    path_args = [
        f"--data={data_dir}",
        f"--inbox={tmp_path}/inbox",
        f"--store={tmp_path}/live",
    ]
    for entry_point in (
        lambda: refresh_report(Register.from_folder(spark, data_dir), report_path),
        lambda: main(["run", "route_audit", f"--data={data_dir}"]),
        lambda: main(["follow", "population", *path_args]),
        lambda: main(["follow", "current-addresses", *path_args]),
    ):
        with pytest.raises(SchemaError, match="addresses lacks the column is_active"):
            entry_point()
    assert collect_sorted_rows(spark.read.parquet(report_path)) == published_rows


def test_lookup_revision_trial_assigns_location_for_each_suggestion_type(
    spark, tmp_path
):
    neighbour_ids = range(1, 4)
    data_dir = write_register(
        tmp_path / "data",
        persons=[person(n) for n in range(1, 10)],
        addresses=[
            *(address(n, line3="Shellside") for n in (*neighbour_ids, 6, 7, 8)),
            address(4, code="0777"),
        ],
        geocodes=[
            *(geocode(n, "Bay", code="0777") for n in neighbour_ids),
            geocode(5, "Vaale"),
        ],
    )
    unknown = ("no_address", "Unknown District", "Unknown Subdistrict")
    outside = ("outside", "Outside Province", "Outside Province")
    bay = ("resolved", "Coast", "Bay")
    assert collect_sorted_rows(
        lookup_revision_trial(spark, data_dir, out_dir=str(tmp_path))
    ) == [
        (*unknown, *unknown, 1),
        (*unknown, "resolved", "Hills", "Vale", 1),
        (*outside, *bay, 1),
        (*outside, "rule", "Coast", "Bay", 3),
        (*bay, *bay, 3),
    ]
    changes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/lookup_revision/changes")
    )
    assert [row[0] for row in changes] == [4, 5, 6, 7, 8]

    revised_register = Register.from_folder(spark, f"{tmp_path}/lookup_revision")
    lookups = {
        name: revised_register.table(name)
        for name in ("postal_map", "name_fixes", "address_rules")
    }
    reassigned_df = assign_location(
        spark, Register.from_folder(spark, data_dir).with_tables(**lookups)
    )
    assert [row[5] for row in collect_sorted_rows(reassigned_df)] == [
        *["resolved"] * 5,
        *["rule"] * 3,
        "no_address",
    ]
