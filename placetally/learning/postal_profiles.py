"""Cluster postal codes by the age distribution of their residents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    struct,
    transform,
)

from placetally.functions.columns import typed_literal
from placetally.functions.dates import in_age_range
from placetally.functions.text import match_key
from placetally.plans.cohort import select_cohort
from placetally.plans.history import ADDRESSES, join_per_person
from placetally.settings import ALL_AGES, REPORTING_DATE, AgeRange
from placetally.sources.folders import materialize
from placetally.sources.register import Register, Source

AGE_BANDS = {
    "share_0_4": AgeRange(0, 4),
    "share_5_18": AgeRange(5, 18),
    "share_19_59": AgeRange(19, 59),
    "share_60_up": AgeRange(60, None),
}
# Planners' heuristic: child-share thresholds that separate established, mixed and young areas.
CHILD_SHARE_LIMITS = (0.4, 0.6)

Centroids = Sequence[Sequence[float]]


def age_distribution_by_postal_code(
    people: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the resident count (``people``) and age band shares per current postal code."""
    postal_code = match_key("address.postal_code")
    shares = [
        (count_if(in_age_range("age_years", age_range)) / count("*")).alias(name)
        for name, age_range in AGE_BANDS.items()
    ]
    return (
        join_per_person(people, ADDRESSES.per_person(addresses))
        .filter(postal_code != "")
        .groupBy(postal_code.alias("postal_code"))
        .agg(count("*").alias("people"), *shares)
    )


def cluster_postal_codes(profiles: DataFrame) -> DataFrame:
    """Add ``group_no`` using population-weighted k-means over the age band shares.

    Clusters are initialised from ``CHILD_SHARE_LIMITS``, so the fit is never worse than that
    heuristic. MLlib's k-means does not accept initial centroids, and its random initialisation
    tends to pick mistyped postal codes with a single resident.
    """
    child_share = col("share_0_4") + col("share_5_18")
    cluster_id = (
        sum((child_share >= limit).cast("int") for limit in CHILD_SHARE_LIMITS) + 1
    )
    squared_error = lit(1.0)
    # The cost never increases and there are finitely many assignments, so centroids must repeat.
    seen_centroids: list[Centroids] = [[]]
    while (
        centroids := _compute_centroids(profiles, cluster_id, squared_error)
    ) not in seen_centroids:
        seen_centroids.append(centroids)
        distances = _squared_distances(centroids)
        squared_error = array_min(distances)
        cluster_id = array_position(distances, squared_error)
    return profiles.withColumn("group_no", cluster_id.cast("int"))


def _compute_centroids(
    profiles: DataFrame, cluster_id: Column, error: Column
) -> Centroids:
    """Return weighted cluster means, reseeding an empty cluster from the worst-fitting code."""
    people = col("people")
    # Sum whole-number counts rather than fractions so that the means are deterministic.
    means = [F.sum(F.round(people * col(band))) / F.sum(people) for band in AGE_BANDS]
    worst_fit = F.max(
        struct((people * error).alias("misfit"), array(*AGE_BANDS).alias("shares"))
    )
    clusters = sorted(
        profiles.groupBy(cluster_id.alias("group_no"))
        .agg(array(*means).alias("centre"), worst_fit.alias("worst"))
        .collect()
    )
    centroids = [row.centre for row in clusters]
    if 0 < len(clusters) <= len(CHILD_SHARE_LIMITS):
        centroids.append(max(row.worst for row in clusters).shares)
    return centroids


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return sum((col(band) - centroid[i]) ** 2 for i, band in enumerate(AGE_BANDS))

    return transform(
        typed_literal(list(centroids), "array<array<double>>"), squared_distance
    )


def learn_postal_profiles(
    spark: SparkSession, source: Source, *, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Cluster postal codes into three groups to distinguish young and established neighbourhoods."""
    register = Register.of(spark, source)
    residents = select_cohort(register, run_date, ALL_AGES)
    return cluster_postal_codes(
        materialize(age_distribution_by_postal_code(residents, register.addresses))
    )
