"""Statistical disclosure control for releasing the report without identifying children."""

from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    col,
    explode,
    floor,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from placetally.functions.columns import all_of, typed_literal, is_true
from placetally.plans.report import CELL_COLUMNS, build_report
from placetally.settings import (
    GRAND_TOTAL,
    OUTSIDE_PROVINCE,
    OUTSIDE_TOTAL,
    PROVINCE_TOTAL,
    REPORTED_SEXES,
    REPORTING_DATE,
)
from placetally.sources.folders import materialize, output_folder
from placetally.sources.register import Register, Source
from placetally.sources.sinks import overwrite_table

# Counts from 1 up to and including this threshold are suppressed.
LARGEST_SMALL_COUNT = 4
SMALLEST_SHOWN_COUNT = LARGEST_SMALL_COUNT + 1
ROUNDING_STEP = 5

_LABEL_COLUMNS = ("row_id", *CELL_COLUMNS)
# Rows that may be suppressed to protect each sex's small counts. A section's ``spare`` is its
# smallest row above SMALLEST_SHOWN_COUNT, so it could be lower without becoming small. Its
# ``floor`` is a row at exactly that count, so it could only be higher. No other detail row gives
# better protection, and suppressing a second one adds none.
_SECONDARY_SUPPRESSION_CANDIDATES = (
    *map("_".join, product(("province", "outside"), ("floor", "spare", "total"))),
    "grand_total",
)


def is_small_count(count: Column) -> Column:
    return count.between(1, LARGEST_SMALL_COUNT)


def mask_and_round(report: DataFrame) -> DataFrame:
    """Mask small counts and round the rest, including totals, to the nearest multiple of five."""
    count = col("count")
    rounded_count = floor(count / ROUNDING_STEP + 0.5) * ROUNDING_STEP
    return report.select(
        *_LABEL_COLUMNS,
        when(~is_small_count(count), rounded_count).alias("shown_count"),
        is_small_count(count).alias("masked"),
    )


def suppress_small_cells(report: DataFrame) -> DataFrame:
    """Suppress small counts, with minimal secondary suppression so they cannot be derived.

    Each sex has three totals: province, outside and grand total. A small count is protected if
    another value is consistent with all published figures, even for a reader who knows which
    suppressed detail rows are small. Among the safe combinations of the seven candidates, the one
    suppressing the fewest rows is selected, with ties broken by the fewest people.
    """
    report = materialize(report)
    suppressions = _choose_secondary_suppressions(_summarise_by_sex(report))
    masked = is_small_count(col("count")) | is_true(
        array_contains("cover_ids", col("row_id"))
    )
    return report.join(suppressions, "sex", "left").select(
        *_LABEL_COLUMNS,
        when(~masked, col("count")).alias("shown_count"),
        masked.alias("masked"),
    )


def _summarise_by_sex(report: DataFrame) -> DataFrame:
    """Summarise suppression candidates and each section's small-count range per reported sex."""
    label, count = col("district"), col("count")
    row = struct("count", "row_id")
    totals = {
        "province": PROVINCE_TOTAL,
        "outside": OUTSIDE_TOTAL,
        "grand": GRAND_TOTAL,
    }
    detail_filters = {
        "province": ~label.isin(OUTSIDE_PROVINCE, *totals.values()),
        "outside": label == OUTSIDE_PROVINCE,
    }
    aggs = [
        F.min(when(label == text, row)).alias(f"{n}_total")
        for n, text in totals.items()
    ]
    for name, is_detail in detail_filters.items():
        small_count = when(is_detail & is_small_count(count), count)
        aggs += [
            F.count(small_count).alias(f"{name}_small"),
            is_true(F.min(small_count) < LARGEST_SMALL_COUNT).alias(
                f"{name}_small_can_rise"
            ),
            is_true(F.max(small_count) > 1).alias(f"{name}_small_can_fall"),
            F.min(when(is_detail & (count == SMALLEST_SHOWN_COUNT), row)).alias(
                f"{name}_floor"
            ),
            F.min(when(is_detail & (count > SMALLEST_SHOWN_COUNT), row)).alias(
                f"{name}_spare"
            ),
        ]
    return report.filter(col("sex").isin(*REPORTED_SEXES)).groupBy("sex").agg(*aggs)


@dataclass(frozen=True)
class _Section:
    """Disclosure checks for one section under the suppression pattern in the ``hide`` struct."""

    name: str

    def hides(self, candidate: str) -> Column:
        return col(f"hide.{self.name}_{candidate}")

    def small_can(self, direction: str) -> Column:
        return col(f"{self.name}_small_can_{direction}")

    def cover_can(self, direction: str) -> Column:
        return self.hides("spare") | (self.hides("floor") & (direction == "rise"))

    def total_can(self, direction: str, other: "_Section") -> Column:
        """Check whether the total could change, offset by the grand total or the other section."""
        opposite = "fall" if direction == "rise" else "rise"
        can_offset = other.hides("total") & (
            other.cover_can(opposite) | other.small_can(opposite)
        )
        return self.hides("total") & (col("hide.grand_total") | can_offset)

    def is_safe(self, other: "_Section") -> Column:
        num_small_cells = col(f"{self.name}_small")
        varies_with_total = (self.small_can("rise") & self.total_can("rise", other)) | (
            self.small_can("fall") & self.total_can("fall", other)
        )
        varies_in_section = (
            (self.small_can("rise") & self.cover_can("fall"))
            | (self.small_can("fall") & self.cover_can("rise"))
            | ((num_small_cells > 1) & self.small_can("rise") & self.small_can("fall"))
        )
        total_is_small = is_small_count(col(f"{self.name}_total.count"))
        return (
            (num_small_cells == 0)
            | varies_with_total
            | (varies_in_section & ~total_is_small)
        )


def _choose_secondary_suppressions(summary: DataFrame) -> DataFrame:
    patterns = typed_literal(
        [
            dict(zip(_SECONDARY_SUPPRESSION_CANDIDATES, flags))
            for flags in product(
                (False, True), repeat=len(_SECONDARY_SUPPRESSION_CANDIDATES)
            )
        ],
        f"array<struct<{', '.join(f'{candidate}: boolean' for candidate in _SECONDARY_SUPPRESSION_CANDIDATES)}>>",
    )

    def is_allowed(candidate: str) -> Column:
        """Check that the candidate is non-zero if suppressed, and not small if published."""
        count = zeroifnull(f"{candidate}.count")
        return when(col(f"hide.{candidate}"), count > 0).otherwise(
            ~is_small_count(count)
        )

    province = _Section("province")
    outside = _Section("outside")
    suppressed = array_compact(
        array(
            *(when(col(f"hide.{c}"), col(c)) for c in _SECONDARY_SUPPRESSION_CANDIDATES)
        )
    )
    num_people = aggregate(
        suppressed, lit(0).cast("bigint"), lambda acc, x: acc + x["count"]
    )
    cost = struct(size(suppressed), num_people, suppressed["row_id"].alias("ids"))
    return (
        summary.withColumn("hide", explode(patterns))
        .filter(all_of(map(is_allowed, _SECONDARY_SUPPRESSION_CANDIDATES)))
        .filter(province.is_safe(outside) & outside.is_safe(province))
        .groupBy("sex")
        .agg(F.min(cost)["ids"].alias("cover_ids"))
    )


def small_cell_masking(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the report with small counts masked and all others rounded."""
    release = mask_and_round(build_report(Register.of(spark, source), run_date))
    return overwrite_table(
        materialize(release), output_folder(spark, out_dir, "rounded_release")
    )


def protected_report_release(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish exact counts with primary and secondary cell suppression applied."""
    release = suppress_small_cells(build_report(Register.of(spark, source), run_date))
    return overwrite_table(release, output_folder(spark, out_dir, "protected_release"))
