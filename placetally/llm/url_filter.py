"""URL filtering with explicit site rules, falling back to association rules mined from labels.

FP-growth finds sets of URL tokens associated with blocked URLs. Rules that meet the support and
confidence thresholds are indexed by their rarest token, so each URL is checked only against the
few rules indexed under its own tokens. Everything runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from placetally.llm.association_rules import TREE_DEPTH, RuleMiner, match_rules
from placetally.llm.casing import lower, lower_ascii
from placetally.llm.tables import flatten_row_struct
from placetally.operators.joins import lookup_join, salted_join
from placetally.operators.ranking import first_per_key
from placetally.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"
# Minimum rule support, both as a fraction of all labelled URLs and as an absolute count.
MIN_SUPPORT = 0.001
MIN_URLS = 2
MIN_CONFIDENCE = 0.9

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct host, path and query tokens, such as ``host:casino``, ignoring numbers."""

    def tokenize_part(part: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_url_part(url, group_index)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_block_rules(
    labelled_df: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    *,
    tree_depth: int = TREE_DEPTH,
) -> DataFrame:
    """Mine all minimal sets of ``tokens`` that predict ``blocked`` for a ``url``.

    Each rule has a ``support``, a ``confidence`` and an index ``token``. URLs are deduplicated
    and count as blocked if any of their rows is. Null URLs and labels are ignored, and the result
    is empty if no URL is blocked. All tokens of a URL are considered: ``tree_depth`` affects only
    the search strategy, not which rules are found.
    """
    urls = materialize(
        labelled_df.select("url", "blocked")
        .dropna()
        .groupBy(col("url").alias("key"))
        .agg(F.max(col("blocked").cast("boolean")).alias("label"))
        .withColumn("held", url_tokens(col("key")))
    )
    num_urls = max(urls.count(), 1)
    min_urls = max(math.ceil(round(min_support * num_urls, 6)), MIN_URLS)
    rules = RuleMiner(min_urls, min_confidence, tree_depth).mine(urls)
    num_blocked = col("positives")
    metrics = (num_blocked / num_urls).alias("support"), (
        num_blocked / col("rows")
    ).alias("confidence")
    return materialize(rules.select("token", "tokens", *metrics))


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, block_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` for each row's URL.

    A site rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain by path
    prefix. The longest rule takes precedence, with ties broken by longer host, then block over
    allow. If no site rule matches, a URL is blocked when it contains all tokens of a mined rule,
    and allowed otherwise. ``mined_rule`` reports the match with the highest confidence.

    URLs that are null or lack ``://`` get an empty host and path and are allowed. URLs are never
    truncated and duplicate rows are kept. Input columns are preserved unless an output column has
    the same name. Site rules containing nulls are ignored, and any input may be empty.
    """
    packed_df = pages.select(
        coalesce("url", lit("")).alias("url"), struct("*").alias("row")
    )
    url = col("url")
    urls = packed_df.select(url).distinct()
    mined_matches = first_per_key(
        match_rules(urls.withColumn("held", url_tokens(url)), block_rules),
        ["url"],
        [desc("confidence"), desc("support"), "tokens"],
    )
    decisions = _best_site_rule(urls, site_rules).join(
        mined_matches.select(url, "tokens"), "url", "full"
    )
    return flatten_row_struct(
        salted_join(packed_df, decisions, ["url"], "left"),
        host=url_host(url),
        path=url_path(url),
        rule=col("rule"),
        verdict=coalesce("verdict", when(isnull("tokens"), ALLOW).otherwise(BLOCK)),
        mined_rule=array_join("tokens", " "),
    )


def _url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _best_site_rule(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for URLs matching a site rule."""
    rules = site_rules.select(lower_ascii(col("host")), "path", "verdict")
    rules = materialize(rules.toDF("site", "prefix", "verdict").dropna())
    max_depth = rules.agg(F.max(size(split("site", r"\.")))).first()[0] or 1
    host_suffixes = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    probe_df = urls.withColumn("host", url_host(col("url"))).select(
        "url", explode(array_distinct(host_suffixes)).alias("site")
    )
    matched_df = (
        lookup_join(probe_df, rules, ["site"], "inner")
        .filter(startswith(url_path(col("url")), "prefix"))
        .withColumn("rule", concat("site", "prefix"))
    )
    order_by = [length("rule").desc(), length("site").desc(), col("verdict") != BLOCK]
    return first_per_key(matched_df, ["url"], order_by).select("url", "rule", "verdict")
