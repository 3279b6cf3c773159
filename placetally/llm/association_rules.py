"""Mine all minimal token itemsets that predict a label, using only SQL functions and MLlib.

A token that predicts the label by itself is a rule and cannot be part of another minimal rule.
Itemsets of the remaining frequent tokens come from FP-growth. It enumerates every subset of a
frequent itemset, which is intractable for baskets that share thirty tokens. Itemsets in such long
baskets are instead mined level-wise, adding one token at a time while a minimal rule is possible.

A rule either occurs in a long positive basket, where the level-wise search finds it, or scores at
least as well on the short baskets as overall. Both kinds of candidate are counted over all baskets,
so the result does not depend on the cutoff between short and long.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from placetally.operators.joins import lookup_join
from placetally.operators.rows import union_all
from placetally.sources.folders import materialize

# Maximum number of tokens in a basket passed to FP-growth.
TREE_DEPTH = 10
# Sentinel item representing the label in a basket. Real tokens are never empty.
_LABEL_TOKEN = ""
_RULE_COLUMNS = ["token", "tokens", "rows", "positives"]


@dataclass(frozen=True)
class RuleMiner:
    """Mines rules that match at least ``min_positives`` positive rows and meet ``min_confidence``."""

    min_positives: int
    min_confidence: float
    tree_depth: int = TREE_DEPTH

    def mine(self, examples: DataFrame) -> DataFrame:
        """Mine rules from rows with a unique ``key``, distinct tokens ``held`` and boolean ``label``.

        Each rule has its sorted ``tokens``, its rarest ``token``, and counts of the ``rows`` it
        matches and the ``positives`` among them. ``examples`` is read twice.
        """
        counts = count("*").alias("rows"), count_if("label").alias("positives")
        occurrences = examples.select("key", "label", explode("held").alias("token"))
        singletons = materialize(
            occurrences.groupBy("token")
            .agg(*counts)
            .filter(self._is_frequent)
            .withColumns({"tokens": array("token"), "rarest": struct("rows", "token")})
        )
        extendable = singletons.filter(~self._is_confident)
        baskets = materialize(
            lookup_join(
                occurrences,
                extendable.select("token"),
                ["token"],
                "inner",
                sized_by=singletons,
            )
            .groupBy("key", "label")
            .agg(sort_array(collect_list("token")).alias("held"))
            .drop("key")
        )
        basket_counts = materialize(baskets.groupBy("held").agg(*counts))
        is_long = size("held") > self.tree_depth
        long_positives = basket_counts.filter(is_long & (col("positives") > 0)).select(
            "held"
        )
        fp_candidates = _index_by_rarest_token(
            self._from_tree(baskets.filter(~is_long)), singletons
        )
        levelwise_counts = self._grow(extendable, long_positives, basket_counts)
        itemset_counts = [
            singletons,
            self._count(materialize(fp_candidates), basket_counts),
            *levelwise_counts,
        ]
        rules = union_all(*(df.select(*_RULE_COLUMNS) for df in itemset_counts)).filter(
            self._is_confident
        )
        return _prune_redundant_rules(materialize(rules.distinct()))

    @property
    def _is_frequent(self) -> Column:
        return col("positives") >= self.min_positives

    @property
    def _is_confident(self) -> Column:
        return col("positives") / col("rows") >= self.min_confidence

    def _from_tree(self, baskets: DataFrame) -> DataFrame:
        """Return the antecedent ``tokens`` of every FP-growth rule that predicts the label."""
        num_baskets = baskets.count()
        if num_baskets < self.min_positives:
            return baskets.limit(0).select(col("held").alias("tokens"))
        items = when(col("label"), array_append("held", _LABEL_TOKEN)).otherwise(
            col("held")
        )
        # Spark rounds the minimum count up, so subtract 0.5 to guard against floating-point error.
        min_support = (self.min_positives - 0.5) / num_baskets
        fp_growth = FPGrowth(minSupport=min_support, minConfidence=self.min_confidence)
        rules = fp_growth.fit(baskets.select(items.alias("items"))).associationRules
        rules = rules.filter(col("consequent")[0] == _LABEL_TOKEN)
        return rules.select(sort_array("antecedent").alias("tokens"))

    def _grow(
        self, singletons: DataFrame, baskets: DataFrame, basket_counts: DataFrame
    ) -> Iterator[DataFrame]:
        """Extend ``singletons`` level by level within ``baskets``, yielding itemsets with counts.

        An itemset is extendable unless it is already a rule or matches the same rows as one of
        its subsets. A candidate is counted only if all its immediate subsets are extendable.
        """
        extendable = singletons
        while not (
            candidates := materialize(_generate_candidate_itemsets(extendable, baskets))
        ).isEmpty():
            itemset_counts = materialize(self._count(candidates, basket_counts))
            yield itemset_counts
            extendable = itemset_counts.filter("rows < rows_of_part").filter(
                ~self._is_confident
            )

    def _count(self, candidates: DataFrame, basket_counts: DataFrame) -> DataFrame:
        """Count each candidate's support over all baskets and keep the frequent ones."""
        return (
            match_rules(basket_counts, candidates)
            .groupBy(*candidates.columns)
            .agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
            .filter(self._is_frequent)
        )


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each basket with every rule whose ``tokens`` are all in ``held``, joining on ``token``."""
    probes = baskets.withColumn("token", explode("held"))
    candidates = lookup_join(probes, rules, ["token"], "inner")
    return candidates.filter(size(array_except("tokens", "held")) == 0)


def _index_by_rarest_token(itemsets: DataFrame, singletons: DataFrame) -> DataFrame:
    """Key each itemset by its rarest ``token``."""
    exploded = itemsets.withColumn("token", explode("tokens"))
    with_frequency = lookup_join(
        exploded, singletons.select("token", "rarest"), ["token"]
    )
    return with_frequency.groupBy("tokens").agg(F.min("rarest")["token"].alias("token"))


def _generate_candidate_itemsets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return one-token extensions in ``baskets`` whose immediate subsets are all in ``itemsets``."""
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    extensions = (
        match_rules(baskets, itemsets.select("token", "tokens"))
        .select("tokens", explode("held").alias("added"))
        .filter(col("added") > element_at("tokens", -1))
        .select(array_append("tokens", col("added")).alias("tokens"))
        .distinct()
        .withColumn("part", explode(subsets))
    )
    subset_counts = itemsets.select(col("tokens").alias("part"), "rows", "rarest")
    min_aggs = F.min("rows").alias("rows_of_part"), F.min("rarest").alias("rarest")
    return (
        lookup_join(extensions, subset_counts, ["part"], "inner")
        .groupBy("tokens")
        .agg(*min_aggs, count("*").alias("known_parts"))
        .filter(col("known_parts") == size("tokens"))
        .select("rarest.token", "tokens", "rarest", "rows_of_part")
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are strict supersets of another rule, which already covers their matches."""
    subset_matches = match_rules(rules.select(col("tokens").alias("held")), rules)
    supersets = (
        subset_matches.filter(size("tokens") < size("held"))
        .select("held")
        .toDF("tokens")
    )
    return rules.join(supersets, "tokens", "left_anti")
