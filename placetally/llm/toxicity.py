"""Toxicity scoring based on the per-word likelihood ratio of toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from placetally.llm.kneser_ney import ClassModels
from placetally.llm.tables import draw
from placetally.llm.tasks import Columns, with_computed_columns
from placetally.sources.folders import materialize, scratch_scope
from placetally.sources.lists import inline_table

THRESHOLD = 0.7
# Per-class limits on the labelled sample. These also bound the model size.
MAX_DOCUMENTS = 20_000
MAX_CHARACTERS = 15_000_000
# Spelling is scored once per distinct word in a slice, so slices are larger than usual.
SLICE_BYTES = 600_000
RIDGE = 0.01


@dataclass(frozen=True)
class ToxicityScorer:
    """Per-class language models with a logistic calibration from their margin to a probability."""

    models: ClassModels
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_documents: int = MAX_DOCUMENTS,
        max_characters: int = MAX_CHARACTERS,
    ) -> "ToxicityScorer":
        """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        Whole documents are randomly sampled per class until ``max_documents`` or
        ``max_characters`` is reached. Ids whose texts alone exceed ``max_characters`` are skipped,
        so each class stays under twice that limit. Null ids and labels are ignored, duplicate
        rows count once, and an id with both labels is treated as toxic. If either class has no
        examples, the scorer never predicts toxicity.
        """
        with scratch_scope(documents.sparkSession):
            sample = sample_labelled_documents(
                documents, labels, max_documents, max_characters
            )
            training_df = materialize(sample)
            models = ClassModels.fit(training_df)
            scored = cls(models).score(training_df).select("margin", "label").toArrow()
        margins, is_toxic = scored.sort_by(
            [("margin", "ascending"), ("label", "ascending")]
        ).columns
        return cls(models, *_calibrate(margins.to_numpy(), is_toxic.to_numpy()))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` between 0 and 1, based only on each row's full ``text``.

        Also adds the per-word ``toxic_log_likelihood`` and ``ordinary_log_likelihood``, and their
        difference as ``margin``. All four are 0 if the text is null, empty or has no words. Rows
        are scored independently, so duplicates get the same score. Input columns are preserved
        unless an output column has the same name.
        """
        broadcast_scorer = documents.sparkSession.sparkContext.broadcast(self)
        output_schema = "score double, margin double, toxic_log_likelihood double,"
        output_schema += " ordinary_log_likelihood double"
        return with_computed_columns(
            documents,
            "text",
            lambda texts: broadcast_scorer.value._score(texts),
            output_schema,
            SLICE_BYTES,
        )

    def keep_ordinary(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        original_names = documents.columns
        temp_names = [
            name if name == "text" else f"column_{i}"
            for i, name in enumerate(original_names)
        ]
        scored_df = self.score(documents.toDF(*temp_names))
        return (
            scored_df.filter(col("score") < threshold)
            .select(*temp_names)
            .toDF(*original_names)
        )

    def _score(self, texts: pa.Array) -> Columns:
        log_likelihoods, word_counts = self.models.log_likelihoods(texts)
        ordinary, toxic = log_likelihoods.T / np.maximum(word_counts, 1)
        score = _sigmoid(self.slope * (toxic - ordinary) + self.intercept)
        return np.where(word_counts > 0, score, 0.0), toxic - ordinary, toxic, ordinary


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_characters: int
) -> DataFrame:
    """Sample ``label`` and ``text`` per class, selecting ids without shuffling any text."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("label")
    )
    text_sizes = documents.select(
        "doc_id", xxhash64("text"), length("text").alias("size")
    )
    doc_sizes = text_sizes.distinct().groupBy("doc_id").agg(F.sum("size").alias("size"))
    eligible_df = doc_sizes.filter(col("size").between(1, max_characters))
    labelled_df = materialize(eligible_df.join(doc_labels.dropna(), "doc_id"))
    sampled_rows = []
    for label, class_count in labelled_df.groupBy("label").count().collect():
        class_df = labelled_df.filter(col("label") == label)
        remaining_chars = max_characters
        for row in draw(class_df, "doc_id", max_documents, class_count).collect():
            if remaining_chars > 0:
                sampled_rows.append((row.doc_id, label))
                remaining_chars -= row.size
    sampled_ids = inline_table(
        documents.sparkSession, sampled_rows, "doc_id bigint, label boolean"
    )
    sample = documents.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return sample.distinct().select("label", "text")


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with balanced class weights and return its slope and intercept."""
    if is_toxic.all() or not is_toxic.any():
        return 0.0, 0.0
    scale = float(np.median(np.abs(margins[is_toxic]))) or 1.0
    features = np.column_stack([margins / scale, np.ones(len(margins))])
    weights = 0.5 / np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    coefficients = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        signed_logits = np.where(is_toxic, -1, 1) * (features @ candidate)
        return (
            weights @ np.logaddexp(0, signed_logits) + RIDGE * candidate @ candidate / 2
        )

    # Newton's method with step halving converges because the loss is strictly convex.
    while True:
        predicted = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - is_toxic)) + RIDGE * coefficients
        )
        hessian = features.T * (
            weights * predicted * (1 - predicted)
        ) @ features + RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        if loss(coefficients) - loss(coefficients - step) < 1e-9:
            return float(coefficients[0] / scale), float(coefficients[1])
        coefficients -= step


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
