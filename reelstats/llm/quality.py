"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and the corpus is an unlabelled mix of high- and low-quality
text. Given the class prior (the fraction of positives), the negative risk can be estimated from
the losses on these two sets. The estimate is constrained to be non-negative to prevent overfitting
(Kiryo et al. 2017). The class prior is also estimated from the two sets (Garg et al. 2021).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from reelstats.llm.batches import (
    build_list_array,
    limit_batch_size,
    map_batches,
    cache_per_worker,
)
from reelstats.llm.corpus import sample_by_key_hash, doc_id, size_aware_join, utf8_text
from reelstats.llm.quality_features import NUM_FEATURES, TextFeatureExtractor
from reelstats.scratch import staging_area

THRESHOLD = 0.3
SAMPLE_ROWS = 10_000
REG_PARAM = 1e-4
STEPS, STEP_SIZE, MOMENTUM = 400, 2.0, 0.95
# Allowed probability that the sampling error of the class prior exceeds its bound.
ERROR_PROBABILITY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on :class:`TextFeatureExtractor` features, with its class prior."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the full ``text`` is high quality, treating null as empty."""
        get_extractor = cache_per_worker(spark, TextFeatureExtractor)
        weights = self.weights.astype(np.float64)
        bias = self.bias
        limit_batch_size(spark)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(np.vecdot(get_extractor()(texts.to_pylist()), weights) + bias)
            )

        return score(utf8_text())


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Fit a quality model, using documents whose ``doc_id`` is in ``trusted`` as positives.

    Samples up to ``sample_rows`` distinct ids from each of the trusted and unlabelled sets, and
    collects only their feature vectors to the driver. ``prior`` overrides the estimated class
    prior. With fewer than two documents in either sample, the model scores every text as 0.5.
    """
    texts = documents.select(doc_id(), utf8_text())
    matched_ids = (
        trusted.select(doc_id())
        .distinct()
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    with staging_area(documents.sparkSession) as stage:
        sampled_ids = stage(
            sample_by_key_hash(matched_ids, "doc_id", sample_rows, "trusted")
        )
        examples = size_aware_join(texts, sampled_ids, "doc_id", "semi").dropDuplicates(
            ["doc_id"]
        )
        positives = _feature_matrix(examples)
    unlabelled = _feature_matrix(
        sample_by_key_hash(texts, "doc_id", sample_rows, "unlabelled")
    )
    if min(len(positives), len(unlabelled)) < 2:
        return QualityModel(
            np.zeros(NUM_FEATURES), 0.0, 0.5 if prior is None else prior
        )

    feature_means = unlabelled.mean(axis=0)
    positives = positives - feature_means
    unlabelled = unlabelled - feature_means
    if prior is None:
        prior = estimate_prior(positives, unlabelled)
    weights, bias = minimise_risk(positives, unlabelled, prior)
    return QualityModel(weights, float(bias - feature_means @ weights), prior)


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates."""
    return documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(model.score(documents.sparkSession) >= threshold)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Conservatively estimate the fraction of positives in the unlabelled set.

    Scores both sets out of fold with a two-fold positive-vs-unlabelled classifier. Above a high
    enough threshold all rows are positive, so the ratio of the two sets' tail fractions gives the
    prior. The threshold with the lowest upper confidence bound is used. The estimate is shrunk by
    half the sampling error, because overestimating the prior forces negatives into the positive
    class, while underestimating it only lowers all scores slightly.
    """

    def loss_gradients(
        pos_logits: np.ndarray, unl_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _sigmoid(pos_logits) - 1, _sigmoid(unl_logits)

    pos_scores, unl_scores = [], []
    for fold in (0, 1):
        weights, bias = _gradient_descent(
            positives[fold::2], unlabelled[fold::2], loss_gradients, STEPS // 4
        )
        pos_scores.append(positives[1 - fold :: 2] @ weights + bias)
        unl_scores.append(unlabelled[1 - fold :: 2] @ weights + bias)
    pos_scores = np.sort(np.concatenate(pos_scores))
    unl_scores = np.sort(np.concatenate(unl_scores))

    pos_tail = 1 - np.searchsorted(pos_scores, pos_scores) / len(pos_scores)
    unl_tail = 1 - np.searchsorted(unl_scores, pos_scores) / len(unl_scores)
    error = np.sqrt(np.log(4 / ERROR_PROBABILITY) / 2) * (
        len(pos_scores) ** -0.5 + len(unl_scores) ** -0.5
    )
    best_index = np.argmin((unl_tail + error) / pos_tail)
    return float(unl_tail[best_index] / pos_tail[best_index] / (1 + error / 2))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise ``prior * positive risk + max(0, negative risk)``."""

    def loss_gradients(
        pos_logits: np.ndarray, unl_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_risk = (
            np.logaddexp(0, unl_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        if negative_risk < 0:
            # The model is overfitting: take a gradient ascent step on this term only.
            return prior * _sigmoid(pos_logits), -_sigmoid(unl_logits)
        # With logistic loss, the two terms on positives sum to a linear function of the logit.
        return np.full_like(pos_logits, -prior), _sigmoid(unl_logits)

    return _gradient_descent(positives, unlabelled, loss_gradients, STEPS)


def _gradient_descent(
    positives: np.ndarray, unlabelled: np.ndarray, loss_gradients: Callable, steps: int
) -> tuple[np.ndarray, float]:
    """Run gradient descent; ``loss_gradients`` maps both sets' logits to per-row gradients."""
    params = np.zeros(positives.shape[1] + 1, np.float32)
    velocity = np.zeros_like(params)
    for step in range(steps):
        weights, bias = params[:-1], params[-1]
        pos_grad, unl_grad = loss_gradients(
            positives @ weights + bias, unlabelled @ weights + bias
        )
        gradient = pos_grad @ positives / len(pos_grad) + unl_grad @ unlabelled / len(
            unl_grad
        )
        # The bias has an implicit feature value of 1 in every row, so it uses a smaller step size.
        gradient = np.append(
            gradient + REG_PARAM * weights, (pos_grad.mean() + unl_grad.mean()) / 4
        )
        velocity = MOMENTUM * velocity + gradient
        params = params - STEP_SIZE * min(1, 4 * (1 - step / steps)) * velocity
    return params[:-1], float(params[-1])


def _feature_matrix(sample: DataFrame) -> np.ndarray:
    spark = sample.sparkSession
    get_extractor = cache_per_worker(spark, TextFeatureExtractor)

    def extract_features(batch: pa.RecordBatch):
        vectors = get_extractor()(batch["text"].to_pylist()).ravel()
        offsets = np.arange(batch.num_rows + 1) * NUM_FEATURES
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "features": build_list_array(vectors, offsets)}
        )

    repartitioned = sample.repartition(spark.sparkContext.defaultParallelism)
    table = map_batches(
        repartitioned, extract_features, "doc_id long, features array<float>"
    ).toArrow()
    vectors = table.sort_by("doc_id")["features"].combine_chunks().flatten()
    return vectors.to_numpy().reshape(-1, NUM_FEATURES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
