"""Secret scanning: broad regexes find candidates and a random forest filters out false positives.

Features include a candidate's length, its character-class transitions, its dictionary coverage,
and the log-odds of its path and context words, learned from labelled findings. Everything runs in
the JVM, using Spark SQL functions and Spark ML's random forest.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    length,
    lit,
    log,
    map_from_arrays,
    md5,
    posexplode,
    regexp_extract_all,
    reverse,
    sort_array,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from placetally.llm.casing import lower
from placetally.llm.secret_candidates import (
    find_candidates,
    shape_features,
    split_words,
)
from placetally.llm.secret_examples import CODE_WORDS, generate_synthetic_findings
from placetally.llm.tables import document_key, draw, flatten_row_struct
from placetally.operators.joins import lookup_join, salted_join
from placetally.sources.folders import materialize

SCORE_THRESHOLD = 0.5
REDACTION = "[SECRET]"
# Maximum size of the labelled sample used to train the forest.
MAX_FINDINGS = 100_000
NUM_TREES = 40
TREE_DEPTH = 10
MIN_DICTIONARY_DOCUMENTS = 5
MIN_WORD_FINDINGS = 5
WORDS_BEFORE, WORDS_AFTER = 3, 2
_FINDING_COLUMNS = ["value", "before", "after", "path"]


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest and a lexicon with a ``weight`` per ``role`` and ``word``."""

    forest: RandomForestClassificationModel
    lexicon: DataFrame

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: DataFrame,
        *,
        max_findings: int = MAX_FINDINGS,
    ) -> "SecretScanner":
        """Train on up to ``max_findings`` rows from ``find_candidates``, labelled ``is_secret``.

        Rows with a null label are dropped, and a ``ValueError`` is raised unless both classes are
        present. ``dictionary`` must have a ``word`` column.
        """
        labelled = findings.select(
            *_FINDING_COLUMNS, col("is_secret").cast("int").alias("label")
        )
        labelled = materialize(labelled.fillna("").dropna().distinct())
        class_counts = dict(labelled.groupBy("label").count().collect())
        if class_counts.keys() != {0, 1}:
            raise ValueError(
                "the labelled findings must include secrets and false alarms"
            )
        sample = draw(
            labelled.withColumn("key", xxhash64("*")),
            "key",
            max_findings,
            sum(class_counts.values()),
        )
        known_words = dictionary.select(lower(col("word")).alias("word")).union(
            findings.sparkSession.range(1).select(explode(lit(CODE_WORDS)))
        )
        word_lengths = known_words.distinct().select(
            lit("part").alias("role"), "word", length("word")
        )
        lexicon = materialize(
            _compute_word_log_odds(sample, class_counts[1] / class_counts[0]).union(
                word_lengths
            )
        )
        # Sort the bounded sample in a single partition so training is reproducible on any cluster.
        examples = (
            _with_features(sample, lexicon).repartition(1).sortWithinPartitions("key")
        )
        classifier = RandomForestClassifier(
            numTrees=NUM_TREES, maxDepth=TREE_DEPTH, seed=0
        )
        return cls(
            classifier.fit(materialize(examples.select("label", "features"))), lexicon
        )

    @classmethod
    def for_corpus(cls, documents: DataFrame) -> "SecretScanner":
        """Fit a scanner on synthetic findings, using a dictionary built from the corpus."""
        return cls.fit(
            generate_synthetic_findings(documents.sparkSession),
            build_corpus_dictionary(documents),
        )

    def scan(self, documents: DataFrame, path_column: str | None = None) -> DataFrame:
        """Return the rows of ``find_candidates`` with ``probability`` and ``is_secret`` added.

        Texts are searched in full. Null or empty texts and empty tables yield no candidates. Null
        ids and paths are allowed, rows with the same id and text are reported once, and other
        columns are ignored. A value that starts with a secret is flagged in full, and candidates
        nested within a secret are dropped.
        """
        scored = self.judge(materialize(find_candidates(documents, path_column)))
        end = col("start") + length("value")
        prefix_window = Window.partitionBy("doc", "start").orderBy(end)
        outermost_first = Window.partitionBy("doc").orderBy("start", end.desc())
        preceding_window = outermost_first.rowsBetween(Window.unboundedPreceding, -1)
        return (
            scored.withColumn("probability", F.max("probability").over(prefix_window))
            .withColumn("is_secret", col("probability") >= SCORE_THRESHOLD)
            .withColumn(
                "covered", F.max(when(col("is_secret"), end)).over(preceding_window)
            )
            .filter(end > coalesce("covered", lit(0)))
            .drop("covered")
        )

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Classify candidates from any scanner, adding ``probability`` and ``is_secret``."""
        scored = self.forest.transform(_with_features(candidates, self.lexicon))
        probability = vector_to_array(col("probability"))[1]
        return scored.select(
            *candidates.columns, probability.alias("probability")
        ).withColumn("is_secret", col("probability") >= SCORE_THRESHOLD)

    def redact(self, documents: DataFrame, path_column: str | None = None) -> DataFrame:
        """Replace each secret in ``text`` with ``REDACTION``, preserving all rows and columns."""
        span = struct("start", (col("start") + length("value")).alias("end"))
        secrets = self.scan(documents, path_column).filter("is_secret")
        spans = secrets.groupBy("doc").agg(
            sort_array(collect_list(span)).alias("spans")
        )
        keyed = documents.select(document_key().alias("doc"), struct("*").alias("row"))
        text = col("row.text")
        clean_segments = zip_with(
            array_prepend("spans.end", lit(0).cast("bigint")),
            array_append("spans.start", length(text).cast("bigint")),
            lambda start, end: substr(
                text, (start + 1).cast("int"), (end - start).cast("int")
            ),
        )
        redacted = coalesce(array_join(clean_segments, REDACTION), text)
        return flatten_row_struct(
            lookup_join(keyed, materialize(spans), ["doc"]), text=redacted
        )


def build_corpus_dictionary(documents: DataFrame) -> DataFrame:
    """Return each standalone ``word`` of 3+ letters that meets the minimum document frequency."""
    word_pattern = r"(?<![^\s(\"])[a-z]{3,}+(?![^\s.,;:!?)\"])"
    words = array_distinct(regexp_extract_all("text", lit(word_pattern), 0))
    doc_counts = documents.select(explode(words).alias("word")).groupBy("word").count()
    return doc_counts.filter(col("count") >= MIN_DICTIONARY_DOCUMENTS).select("word")


def _extract_context_words(findings: DataFrame) -> DataFrame:
    """Return one row per value, context or path ``word``, with its ``role`` and ``distance``."""
    words_by_role = {
        "part": split_words(col("value")),
        "before": F.slice(reverse(split_words(col("before"))), 1, WORDS_BEFORE),
        "after": F.slice(split_words(col("after")), 1, WORDS_AFTER),
        "path": split_words(col("path")),
    }
    role_map = map_from_arrays(lit(list(words_by_role)), array(*words_by_role.values()))
    passthrough_columns = [
        name for name in findings.columns if name not in _FINDING_COLUMNS
    ]
    return findings.select(
        *passthrough_columns, explode(role_map).alias("role", "words")
    ).select(
        *passthrough_columns, "role", posexplode("words").alias("distance", "word")
    )


def _compute_word_log_odds(sample: DataFrame, prior_odds: float) -> DataFrame:
    """Compute the smoothed log-odds ratio of a secret for each frequent context or path word."""
    positives = count_if(col("label") == 1)
    negatives = count_if(col("label") == 0)
    log_odds_ratio = log((positives / prior_odds + 1) / (negatives + 1))
    return (
        _extract_context_words(sample)
        .filter(col("role") != "part")
        .groupBy("role", "word")
        .agg(log_odds_ratio.alias("weight"), count("*").alias("findings"))
        .filter(col("findings") >= MIN_WORD_FINDINGS)
        .drop("findings")
    )


def _with_features(findings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a ``features`` vector to each finding. Duplicate findings share one lexicon lookup."""

    def role_weight(role: str, condition: Column | bool = True) -> Column:
        return when((col("role") == role) & condition, col("weight"))

    word_aggs = {
        "covered_letters": F.sum(role_weight("part")),
        "word_before": F.max(role_weight("before", col("distance") == 0)),
        "most_telling_before": F.max(role_weight("before")),
        "least_telling_before": F.min(role_weight("before")),
        "most_telling_after": F.max(role_weight("after")),
        "most_telling_in_path": F.max(role_weight("path")),
        "least_telling_in_path": F.min(role_weight("path")),
    }
    keyed = findings.withColumn("look", unhex(md5(to_json(struct(*_FINDING_COLUMNS)))))
    words = _extract_context_words(keyed.select("look", *_FINDING_COLUMNS).distinct())
    # Prune the lexicon: it grows with the corpus, but few of its words occur in any finding.
    pruned_lexicon = lexicon.join(
        words.select("role", "word").distinct(), ["role", "word"], "left_semi"
    )
    word_features = (
        lookup_join(words, materialize(pruned_lexicon), ["role", "word"], "inner")
        .groupBy("look")
        .agg(*(expr.alias(name) for name, expr in word_aggs.items()))
    )
    features = {name: coalesce(name, lit(0.0)) for name in word_aggs} | shape_features()
    features["dictionary_coverage"] = (
        features.pop("covered_letters") / features["length"]
    )
    vector = array_to_vector(
        array(*(expr.cast("double") for expr in features.values()))
    )
    return salted_join(keyed, word_features, ["look"], "left").select(
        *findings.columns, vector.alias("features")
    )
