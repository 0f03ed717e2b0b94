"""Language identification with unigram language models over a fixed subword vocabulary.

Each language assigns a probability to every piece. The likelihood of a text is the sum over all of
its segmentations, computed with the forward algorithm. The probabilities are learned by expectation
maximisation (EM; Kudo 2018).

Pieces do not cross word boundaries, so the likelihood factorises over words. Training therefore
computes corpus word counts once and iterates on them, and scoring handles a batch's distinct words.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelstats.llm.batches import limit_batch_size, map_batches, cache_per_worker
from reelstats.llm.corpus import doc_id, utf8_text
from reelstats.llm.lattice import (
    Lattice,
    PieceTrie,
    edge_probabilities,
    log_likelihoods,
)
from reelstats.llm.words import split_words
from reelstats.scratch import staging_area

UNDETERMINED = "und"
ITERATIONS = 3
# Probability mass spread uniformly over the vocabulary, so that no piece rules a language out.
SMOOTHING = 1e-3
# Caps the size of the model that is collected and broadcast: 100 MB with 50,000 pieces.
MAX_LANGUAGES = 256
# Languages are scored in batches, so that task memory does not grow with the number of languages.
LANGUAGE_BATCH_SIZE = 8


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log priors, and a piece-by-language matrix of log probabilities."""

    pieces: list[bytes]
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    documents: DataFrame, pieces: list[bytes], iterations: int = ITERATIONS
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    ``pieces`` must include all 256 single bytes. Without labelled rows the model has no languages.
    """
    spark = documents.sparkSession
    labelled = documents.filter(col("lang").isNotNull()).select("lang", utf8_text())
    lang_rows = sorted(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row[0] for row in lang_rows]
    counts = np.array([row[1] for row in lang_rows], float)

    log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    get_trie = cache_per_worker(spark, PieceTrie, pieces)
    with staging_area(spark) as stage:
        word_counts = stage(_count_words(labelled, languages))
        for _ in range(iterations if languages else 0):
            expected_counts = _compute_expected_counts(
                word_counts, get_trie, log_probabilities
            )
            piece_probs = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
            log_probabilities = np.log(
                (1 - SMOOTHING) * piece_probs + SMOOTHING / len(pieces)
            )
    return LanguageModel(
        pieces, languages, np.log(counts / counts.sum()), log_probabilities
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and probability ``score``.

    Predictions use the full text and no other column. Ties are broken by language name. The result
    is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    if not model.languages:
        default_cols = [lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")]
        return documents.select(doc_id(), *default_cols)
    get_scorer = cache_per_worker(
        documents.sparkSession,
        _build_text_scorer,
        model.pieces,
        model.log_probabilities,
    )
    labels = np.array(model.languages, object)
    log_priors = model.log_priors

    def predict_batch(batch: pa.RecordBatch):
        log_joint = log_priors + get_scorer()(batch["text"])
        relative_probs = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        letter_mask = batch["has_letter"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": np.where(
                    letter_mask, labels[log_joint.argmax(axis=1)], UNDETERMINED
                ),
                "score": np.where(letter_mask, 1 / relative_probs.sum(axis=1), 0.0),
            }
        )

    has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False)).alias("has_letter")
    texts = documents.select(doc_id(), utf8_text(), has_letter)
    return map_batches(
        texts, predict_batch, "doc_id long, lang_pred string, score double"
    )


def _count_words(labelled: DataFrame, languages: list[str]) -> DataFrame:
    lang_to_id = {language: lang_id for lang_id, language in enumerate(languages)}

    def count_batch(batch: pa.RecordBatch):
        words = split_words(batch["text"])
        lang_ids = np.array(
            [lang_to_id[language] for language in batch["lang"].to_pylist()]
        )
        keys = (
            words.codes.astype(np.int64) * len(lang_to_id)
            + lang_ids[words.text_of_each()]
        )
        keys, counts = np.unique(keys, return_counts=True)
        codes, lang_ids = np.divmod(keys, len(lang_to_id))
        decoded_words = words.distinct.take(codes)
        yield pa.record_batch(
            {"language": lang_ids, "word": decoded_words, "n": counts}
        )

    partial_counts = map_batches(
        labelled, count_batch, "language long, word binary, n long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    word_counts: DataFrame, get_trie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language under the current probabilities (the E-step)."""
    limit_batch_size(word_counts.sparkSession)
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(
        log_probabilities
    )

    def count_partition(batches):
        log_probs = broadcast_log_probs.value
        partition_counts = np.zeros(log_probs.size)
        for batch in batches:
            _accumulate_expected_counts(partition_counts, batch, get_trie(), log_probs)
        indices = np.flatnonzero(partition_counts)
        yield pa.record_batch({"cell": indices, "uses": partition_counts[indices]})

    partial_counts = word_counts.mapInArrow(count_partition, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_log_probs.unpersist()
    expected_counts = np.zeros(log_probabilities.shape)
    expected_counts.flat[totals["cell"].to_numpy()] = (
        totals["uses"].to_numpy().clip(min=0)
    )
    return expected_counts


def _accumulate_expected_counts(
    expected_counts: np.ndarray,
    batch: pa.RecordBatch,
    trie: PieceTrie,
    log_probabilities: np.ndarray,
) -> None:
    lang_ids = batch["language"].to_numpy()
    counts = batch["n"].to_numpy()

    def get_flat_indices(lattice: Lattice) -> np.ndarray:
        return lattice.piece * log_probabilities.shape[1] + lang_ids[lattice.word]

    def get_edge_weights(lattice: Lattice) -> np.ndarray:
        return log_probabilities.take(get_flat_indices(lattice))

    for lattice, edge_probs in edge_probabilities(
        trie, batch["word"], get_edge_weights
    ):
        np.add.at(
            expected_counts,
            get_flat_indices(lattice),
            edge_probs * counts[lattice.word],
        )


def _build_text_scorer(pieces: list[bytes], log_probabilities: np.ndarray) -> Callable:
    """Return a function that computes the log likelihood of each text in a batch per language."""
    trie = PieceTrie(pieces)
    log_prob_chunks = [
        np.ascontiguousarray(log_probabilities[:, start : start + LANGUAGE_BATCH_SIZE])
        for start in range(0, log_probabilities.shape[1], LANGUAGE_BATCH_SIZE)
    ]

    def score_texts(texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        text_indices = words.text_of_each()
        return np.column_stack(
            [
                np.bincount(text_indices, word_scores.take(words.codes), len(texts))
                for log_probs in log_prob_chunks
                for word_scores in log_likelihoods(trie, words.distinct, log_probs).T
            ]
        )

    return score_texts
