"""Predict how likely each person's recorded postal code is to change."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    datediff,
    exp,
    expr,
    get,
    lit,
    log1p,
    struct,
    when,
    zeroifnull,
)

from placetally.functions.addresses import has_placeholder
from placetally.functions.dates import (
    age_in_years,
    as_date,
    start_of_day,
    resolve_run_date,
    subtract_years,
)
from placetally.functions.text import digits, match_key
from placetally.learning.holdout import TRAIN, holdout_split
from placetally.operators.joins import lookup_join
from placetally.plans.cohort import select_cohort
from placetally.plans.history import ADDRESSES, join_per_person
from placetally.settings import REPORTING_DATE
from placetally.sources.folders import materialize
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN


def build_move_examples(
    cohort: DataFrame, register: Register, cutoff: date
) -> DataFrame:
    """Build labelled examples for cohort members with an address before the cutoff.

    ``signals`` holds the features as of the cutoff, and ``moved`` is the label.
    """
    code = match_key("postal_code")
    is_before_cutoff = col(DATE_ADDED_COLUMN) < start_of_day(cutoff)
    is_usable = expr(ADDRESSES.usable_if)

    def if_before_cutoff(value: Column) -> Column:
        return when(is_before_cutoff, value)

    histories = register.addresses.groupBy("pmi_id").agg(
        ADDRESSES.newest(among=is_usable & is_before_cutoff),
        ADDRESSES.newest(among=is_usable)["postal_code"].alias("code_now"),
        count_if(is_before_cutoff).alias("visits"),
        count_if(is_before_cutoff & (col("is_active") == 0)).alias("retired"),
        (F.min(if_before_cutoff(code)) != F.max(if_before_cutoff(code))).alias(
            "several_codes"
        ),
        F.max(if_before_cutoff(struct(DATE_ADDED_COLUMN, code.alias("code")))).alias(
            "last_visit"
        ),
    )
    people = join_per_person(cohort, histories).filter(col("address").isNotNull())
    mapped_codes = register.postal_map.select(code.alias("code")).distinct()
    enriched = lookup_join(
        people.select("*", "address.*").withColumn("code", code),
        mapped_codes.withColumn("is_mapped", lit(True)),
        ["code"],
        sized_by=register.postal_map,
    )
    features = [
        zeroifnull(column.cast("double"))
        for column in _feature_columns(cutoff).values()
    ]
    return enriched.select(
        "pmi_id",
        holdout_split().alias("split"),
        (col("code") != match_key("code_now")).alias("moved"),
        array(*features).alias("signals"),
    )


def _feature_columns(cutoff: date) -> dict[str, Column]:
    return {
        "age": age_in_years("date_of_birth", lit(cutoff)),
        "age of the address": log1p(datediff(lit(cutoff), as_date(DATE_ADDED_COLUMN))),
        "addresses taken down": log1p("visits"),
        "addresses retired": log1p("retired"),
        "had another code": col("several_codes"),
        "seen again since": col(f"last_visit.{DATE_ADDED_COLUMN}")
        > col(DATE_ADDED_COLUMN),
        "last seen with another code": col("last_visit.code") != col("code"),
        "last seen without a code": col("last_visit.code").isNull(),
        "code is in the postal map": col("is_mapped"),
        "code is malformed or a filler": ~col("code").rlike(r"^(?!(\d)\1{3})\d{4}$"),
        "no house number": digits("address_line1") == "",
        "placeholder": has_placeholder(),
    }


def score_risk(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and predict ``risk`` for every row."""
    train_df = examples.filter(col("split") == TRAIN).select(
        array_to_vector("signals").alias("features"),
        col("moved").cast("double").alias("label"),
    )
    base_rate = train_df.agg(avg("label")).first()[0] or 0.0
    risk = lit(base_rate)
    if 0 < base_rate < 1:
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5).fit(train_df)
        weights = model.coefficients.tolist()
        terms = (get("signals", i) * weight for i, weight in enumerate(weights))
        risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return examples.select("pmi_id", "split", "moved", risk.alias("risk"))


def learn_move_risk(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | None = REPORTING_DATE,
    years: int = 3,
) -> DataFrame:
    """Score children's move risk from recent history so clinics can prioritise address checks."""
    register = Register.of(spark, source)
    run_date = resolve_run_date(run_date)
    cutoff = subtract_years(run_date + timedelta(days=1), years)
    examples = build_move_examples(select_cohort(register, run_date), register, cutoff)
    return score_risk(materialize(examples))
