"""Finding the strings that might be secrets, and describing their shape. SQL functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    inline,
    left,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
)

from placetally.llm.casing import lower_ascii
from placetally.llm.tables import document_key

CONTEXT_CHARS = 60
# How the keys of well-known services begin.
KEY_PREFIX_PATTERN = r"A[KS]IA[A-Z0-9]{16}\b|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ"
_PRIVATE_KEY_PATTERN = "[A-Z ]{0,20}PRIVATE KEY-----"

CANDIDATE_PATTERN = "(?<![A-Za-z0-9])(?:{})".format(
    "|".join(
        [
            rf"-----BEGIN {_PRIVATE_KEY_PATTERN}[A-Za-z0-9+/=\r\n\\]*+(?:-----END {_PRIVATE_KEY_PATTERN})?",
            # A long token that is no plain word, with the dotted parts of a web token.
            rf"(?<![_+/-])(?=[\w+/-]{{16}})(?={KEY_PREFIX_PATTERN}|[\w+/-]*?(?:\d|[a-z][A-Z]))"
            r"[\w+/-]++(?:\.[\w-]{16,}+){0,2}(?:={1,2}+(?![^\s\"',;)])(?![\"']\w))?",
            # The password in a URL.
            r"(?<=:)[^\s:/@\"']{4,}+(?=@)",
            # Any assigned value.
            r"(?<=[=:] ?[\"']?)[^\s\"'/=:,;]{6,}+",
        ]
    )
)

_ANY_PRIVATE_KEY_PATTERN = "[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Values in their whole extent, each as the group that ends its match. They are sought apart from
# ``CANDIDATE`` and from each other, so that a harmless value cannot hide a secret within it.
FULL_VALUE_PATTERNS = [
    # An unquoted value, up to closing punctuation or the next setting. URLs are passed over.
    r"[=:](?:(?<=:)//[^\s\"'?;]*+|(?<=:)\h*+(?=[A-Za-z_.-]++=[^\s=])|\h*+("
    r"(?:[^\s\"'.,;:&)\]}]++|[.,;:&)\]}]++(?=[^\s\"'])(?!(?<=[,;&])[A-Za-z_][\w.-]*+[=:]))++))",
    # A quoted value, in which a quote may be escaped.
    *(rf"[=:]\h*+{quote}((?:[^{quote}\\\r\n]++|\\.)++)(?={quote})" for quote in "\"'"),
    # A private key through its END line or, if it has none, through its headers and body.
    rf"(-----BEGIN {_ANY_PRIVATE_KEY_PATTERN}(?:"
    rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_ANY_PRIVATE_KEY_PATTERN}|"
    r"(?:(?:Proc-Type|DEK-Info):\h*+[\w,-]++|(?:\R|\\[nr])\h*+|[A-Za-z0-9+/=]++|\\)*+))",
]
MIN_VALUE_CHARS = 6


def find_candidates(documents: DataFrame, path_column: str | None) -> DataFrame:
    """Each candidate's ``value``, its ``start`` in code points from 0, and the text around it.

    The other columns are the ``doc`` key, ``doc_id`` and ``path``, which is empty if unknown.
    Candidates may overlap.
    """
    path = (
        coalesce(col(path_column).cast("string"), lit("")) if path_column else lit("")
    )
    texts = documents.select(
        document_key().alias("doc"), "doc_id", path.alias("path"), "text"
    )
    searches = array(
        _find_matches(CANDIDATE_PATTERN, 0),
        *(_find_matches(pattern, 1) for pattern in FULL_VALUE_PATTERNS),
    )
    matched = texts.select(
        "doc", "doc_id", "path", posexplode(searches).alias("kind", "found")
    )

    # Of rows equal in id and text, that of the first path stands for all.
    found = (
        matched.select("doc", "doc_id", "path", "kind", inline("found"))
        .groupBy("doc", "doc_id", "kind", "number", "value", "step", "before", "after")
        .agg(F.min("path").alias("path"))
        .repartition("doc")
    )
    end = F.sum("step").over(Window.partitionBy("doc", "kind").orderBy("number"))
    last_kind = F.max("kind").over(
        Window.partitionBy("doc", "start", F.length("value"))
    )
    return (
        found.withColumn("start", end - F.length("value"))
        .filter((col("kind") == 0) | (F.length("value") >= MIN_VALUE_CHARS))
        .withColumn("last_kind", last_kind)
        .filter(col("kind") == col("last_kind"))
        .drop("kind", "last_kind", "number", "step")
    )


def _find_matches(pattern: str, group: int) -> Column:
    """The matches in ``text``, each with the ``step`` from the end of the last to its own end."""

    def describe(found: Column) -> Column:
        def one(match: Column, number: Column) -> Column:
            value = found["values"][number]
            gap = found["gaps"][number]
            previous = coalesce(get(found["matches"], number - 1), lit(""))
            # However many blanks stand before a value, its name must stay within the context.
            lead = regexp_replace(
                left(match, F.length(match) - F.length(value)), r"\h+", " "
            )
            return struct(
                number.alias("number"),
                value.alias("value"),
                (F.length(gap) + F.length(match)).alias("step"),
                right(concat(previous, gap, lead), lit(CONTEXT_CHARS)).alias("before"),
                left(found["gaps"][number + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        return transform(found["matches"], one)

    def dissect(matches: Column) -> Column:
        values = regexp_extract_all("text", lit(pattern), group) if group else matches
        gaps = split("text", pattern)
        return struct(
            matches.alias("matches"), values.alias("values"), gaps.alias("gaps")
        )

    # As the one element of an array, each result is computed once and not for every match.
    matches = array(regexp_extract_all("text", lit(pattern), 0))
    if_any = F.filter(matches, lambda found: size(found) > 0)
    return flatten(transform(transform(if_any, dissect), describe))


def shape_features() -> dict[str, Column]:
    """Numbers that describe a candidate's ``value`` and the punctuation around it."""
    value = col("value")
    length = greatest(F.length("value"), lit(1))

    def rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    return {
        "length": length,
        "digits": rate(r"\d"),
        "capitals": rate("[A-Z]"),
        "symbols": rate("[^A-Za-z0-9]"),
        "letter_digit_transitions": rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_transitions": rate("[a-z](?=[A-Z])"),
        "vowel_transitions": rate(
            "(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"
        ),
        "repeat_transitions": rate(r"(.)(?=\1)"),
        "is_hexadecimal": value.rlike("^[0-9a-fA-F]+$"),
        "has_key_prefix": value.rlike(f"^(?:{KEY_PREFIX_PATTERN}|-----BEGIN)"),
        "is_in_login": col("before").rlike(r"://[^\s/:]*:$")
        & col("after").startswith("@"),
        "is_assigned": col("before").rlike(r"[=:]\h*[\"']?$"),
    }


def split_words(text: Column) -> Column:
    """The lower-case words of code or prose, split at case changes as well."""
    words = regexp_extract_all(text, lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0)
    return transform(words, lower_ascii)
