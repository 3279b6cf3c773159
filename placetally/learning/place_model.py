"""Predict the subdistrict from address text, as a successor to the hand-written rules.

An address's features (``clues``) are its postal code, suburb and town, plus every word of every
line, both alone and crossed with the postal code. Each feature votes for all places it was seen
in, with more weight the more concentrated it is in one place. The model is the table of these
votes. It grows with the number of streets in the province, so it is never collected to the driver
and only a bounded subset is broadcast.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    lower,
    map_from_entries,
    mode,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from placetally.functions.addresses import ADDRESS_LINE_COLUMNS
from placetally.functions.columns import sum_where
from placetally.functions.text import match_key
from placetally.learning.holdout import TRAIN, UNLABELLED, holdout_split
from placetally.operators.joins import lookup_join
from placetally.operators.skew import repartition_by_load
from placetally.operators.totals import count_by, share_within
from placetally.plans.history import get_people_with_address
from placetally.plans.location import flatten_location
from placetally.plans.places import conform_places, spelling
from placetally.settings import OUTSIDE_PROVINCE, UNKNOWN_SUBDISTRICT
from placetally.sources.folders import materialize
from placetally.sources.register import Register, Source
from placetally.sources.schemas import DATE_ADDED_COLUMN

# Scale factor for each feature's vote weights. Weights are integers, so sums are deterministic.
VOTES_PER_FEATURE = 1_000_000_000
# Added to the confidence denominator so a single weak feature cannot yield high confidence.
SMOOTHING_VOTES = VOTES_PER_FEATURE // 4
# Features that vote for the most places are broadcast, up to this many 8-byte weights in total.
MAX_BROADCAST_WEIGHTS = 4_000_000


def label_addresses(people: DataFrame, register: Register) -> DataFrame:
    """Assign each current address a ``split`` and, where possible, a ``label`` from its geocode.

    A geocode older than the address refers to a previous home, so it is not used as a label.
    """
    districts = register.places.select(
        match_key("district").alias("given_district")
    ).distinct()
    locations = flatten_location(people).withColumn(
        "given_district", spelling("district", "district", register.name_fixes)
    )
    conformed = lookup_join(
        conform_places(locations, register),
        districts.withColumn("is_ours", lit(True)),
        ["given_district"],
        sized_by=register.places,
    )
    is_outside_province = col("given_district").isNotNull() & col("is_ours").isNull()
    label = when(
        col(f"geocode.{DATE_ADDED_COLUMN}") >= col(f"address.{DATE_ADDED_COLUMN}"),
        coalesce("subdistrict", when(is_outside_province, OUTSIDE_PROVINCE)),
    )
    split = when(label.isNull(), UNLABELLED).otherwise(holdout_split())
    return conformed.select(
        "pmi_id",
        split.alias("split"),
        label.alias("label"),
        *ADDRESS_LINE_COLUMNS,
        "postal_code",
    )


def with_hashed_features(addresses: DataFrame) -> DataFrame:
    """Replace the address lines and postal code with ``clues``, an array of hashed features."""

    def hash_feature(namespace: str, text: Column, *context: Column) -> Column:
        return when(text != "", xxhash64(lit(namespace), text, *context))

    tag_regex = r"\(\w+\)"
    normalised = addresses.withColumns(
        {
            "tag": lower(
                regexp_extract(concat_ws(" ", *ADDRESS_LINE_COLUMNS[1:3]), tag_regex, 0)
            ),
            "postal_code": lower(trim("postal_code")),
            **{
                line: trim(
                    regexp_replace(lower(line), rf"(?:{tag_regex}|\P{{L}})++", " ")
                )
                for line in ADDRESS_LINE_COLUMNS
            },
        }
    )
    # The suburb belongs on the third line but is often entered on the second.
    _, *areas, town = map(col, ADDRESS_LINE_COLUMNS)
    code = col("postal_code")
    field_features = array(
        hash_feature("code", code),
        hash_feature("tag", col("tag")),
        hash_feature("town", town),
        *(hash_feature("area", area) for area in areas),
    )
    word_features = transform(
        F.split(concat_ws(" ", *ADDRESS_LINE_COLUMNS), " "),
        lambda word: array(
            hash_feature("word", word), hash_feature("word in code", word, code)
        ),
    )
    features = array_distinct(
        array_compact(concat(field_features, flatten(word_features)))
    )
    return normalised.withColumn("clues", features).drop(
        "tag", "postal_code", *ADDRESS_LINE_COLUMNS
    )


def fit_vote_model(examples: DataFrame) -> DataFrame:
    """Fit the model on rows with ``clues`` and a ``label``, returning ``votes`` per ``clue``."""
    counts = count_by(
        examples.select(explode("clues").alias("clue"), "label"), ["clue", "label"]
    )
    priors = count_by(examples, ["label"]).select(
        "label", share_within([]).alias("usual")
    )
    counts = lookup_join(counts, materialize(priors), ["label"])
    by_feature = Window.partitionBy("clue")
    counts = counts.withColumn(
        "share", col("people") / (F.sum("people").over(by_feature) + 1)
    )
    # Down-weight uninformative features, such as "road", whose distribution matches the prior.
    divergence = F.sum(greatest(col("share") - col("usual"), lit(0))).over(by_feature)
    weight = floor(col("share") ** 2 * F.round(divergence, 6) * VOTES_PER_FEATURE) + 1
    vote = struct(col("label").alias("place"), weight.alias("weight"))
    return (
        counts.withColumn("vote", vote)
        .groupBy("clue")
        .agg(collect_list("vote").alias("votes"))
    )


def predict(people: DataFrame, model: DataFrame, fallback: str) -> DataFrame:
    """Replace ``clues`` with the ``predicted`` place and its ``confidence``.

    An address with no known features gets the fallback and zero confidence. The long vote lists of
    common features are broadcast and summed within each partition. Only the votes of the remaining
    features are shuffled.
    """
    passthrough_cols = [name for name in people.columns if name != "clues"]
    places_df = model.select(explode("votes.place")).distinct()
    places = sorted(place for (place,) in places_df.collect())
    if not places:
        fallback_cols = {"predicted": lit(fallback), "confidence": lit(0.0)}
        return people.select(*passthrough_cols).withColumns(fallback_cols)
    is_common = size("votes") > _vote_count_threshold(
        model, MAX_BROADCAST_WEIGHTS // len(places)
    )
    vote_maps = model.filter(is_common).select(
        "clue", map_from_entries("votes").alias("votes")
    )
    weights = array(*(zeroifnull(col("votes")[place]) for place in places))
    common_weights = materialize(vote_maps.select("clue", weights.alias("weights")))
    row_count = people.count()

    common_scores = (
        repartition_by_load(people, "pmi_id", row_count)
        .select(*passthrough_cols, explode_outer("clues").alias("clue"))
        .join(broadcast(common_weights), "clue", "left")
        .groupBy(*passthrough_cols)
        .agg(
            array(*(F.sum(col("weights")[i]) for i in range(len(places)))).alias(
                "common"
            )
        )
    )
    features = people.select("pmi_id", explode("clues").alias("clue"))
    features = features.join(
        broadcast(common_weights.select("clue")), "clue", "left_anti"
    )
    rare_votes = lookup_join(
        features, model.filter(~is_common), ["clue"], "inner", sized_by=model
    )
    place_totals = array(
        *(sum_where(col("place") == place, "weight") for place in places)
    )
    rare_scores = (
        repartition_by_load(
            rare_votes.select("pmi_id", inline("votes")), "pmi_id", row_count
        )
        .groupBy("pmi_id")
        .agg(place_totals.alias("rare"))
    )

    def null_safe_add(left: Column, right: Column) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    scores = zip_with("common", coalesce("rare", array()), null_safe_add)
    scored = common_scores.join(rare_scores.hint("merge"), "pmi_id", "left").withColumn(
        "scores", scores
    )
    max_score = array_max("scores")
    total = aggregate("scores", lit(SMOOTHING_VOTES).cast("bigint"), null_safe_add)
    top_place = element_at(lit(places), array_position("scores", max_score).cast("int"))
    return scored.select(
        *passthrough_cols,
        when(max_score > 0, top_place).otherwise(fallback).alias("predicted"),
        (max_score / total).alias("confidence"),
    )


def _vote_count_threshold(model: DataFrame, feature_budget: int) -> int:
    """Return the smallest ``votes`` length exceeded by at most ``feature_budget`` features."""
    for n_votes, n_features in sorted(
        model.groupBy(size("votes")).count().collect(), reverse=True
    ):
        feature_budget -= n_features
        if feature_budget < 0:
            return n_votes
    return 0


def learn_place_from_address(spark: SparkSession, source: Source) -> DataFrame:
    """Train on geocoded addresses and predict a place for every address."""
    register = Register.of(spark, source)
    people = materialize(
        with_hashed_features(
            label_addresses(get_people_with_address(register), register)
        )
    )
    train_df = people.filter(col("split") == TRAIN)
    majority_label = train_df.agg(mode("label", deterministic=True)).first()[0]
    return predict(
        people,
        materialize(fit_vote_model(train_df)),
        majority_label or UNKNOWN_SUBDISTRICT,
    )
