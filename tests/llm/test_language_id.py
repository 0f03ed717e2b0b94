import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelstats.llm import queries
from reelstats.llm.language_id import fit_language_model, identify_languages
from reelstats.llm.lattice import PieceTrie, edge_probabilities, log_likelihoods
from tests.llm.corpora import make_corpus_df, stored

PIECES = [bytes([value]) for value in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"bab",
    b" a",
    b"xy",
]
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def compute_likelihoods_and_counts(words, weights, window_bytes):
    """Return each word's log likelihood and each piece's expected count across all words."""
    trie = PieceTrie(PIECES)
    words = pa.array(words, pa.binary())
    counts = np.zeros(len(PIECES))
    lattices = edge_probabilities(
        trie, words, lambda edges: weights[edges.piece], window_bytes
    )
    for lattice, probabilities in lattices:
        np.add.at(counts, lattice.piece, probabilities)
    return log_likelihoods(trie, words, weights[:, None], window_bytes)[:, 0], counts


def forward_backward(word, weights):
    """Compute one word's log likelihood and expected piece counts by standard forward-backward."""
    edges = [
        (start, end, PIECES.index(word[start:end]))
        for start in range(len(word))
        for end in range(start + 1, min(start + 3, len(word)) + 1)
        if word[start:end] in PIECES
    ]
    alpha, beta = np.full((2, len(word) + 1), -np.inf)
    alpha[0] = beta[-1] = 0
    for start, end, piece_id in edges:
        alpha[end] = np.logaddexp(alpha[end], alpha[start] + weights[piece_id])
    counts = np.zeros(len(PIECES))
    for start, end, piece_id in reversed(edges):
        beta[start] = np.logaddexp(beta[start], weights[piece_id] + beta[end])
        counts[piece_id] += math.exp(
            alpha[start] + weights[piece_id] + beta[end] - alpha[-1]
        )
    return alpha[-1], counts


@pytest.mark.parametrize("window_bytes", [1, 2, 3, 7, 100])
def test_lattice_sums_over_all_segmentations(window_bytes):
    weights = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES))))
    words = [b"", b" ababab", b"a", b"", b"b", b"\xff\x00xy", b"babba", b""]
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word in words:
        segmentations = [
            (piece_ids, math.exp(weights[piece_ids].sum()))
            for piece_ids in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for piece_ids, probability in segmentations:
            np.add.at(counts, piece_ids, probability / likelihoods[-1])

    actual_log_likelihoods, actual_counts = compute_likelihoods_and_counts(
        words, weights, window_bytes
    )
    assert actual_log_likelihoods == pytest.approx(np.log(likelihoods))
    assert actual_counts == pytest.approx(counts)


@pytest.mark.parametrize("length", [2047, 2304, 2305, 4352, 9001])
@pytest.mark.parametrize("alphabet", [[b"a", b"b", b"xy"], [b"ab"]])
def test_long_words_include_segmentations_across_window_boundaries(length, alphabet):
    rng = np.random.default_rng(length)
    weights = np.log(rng.dirichlet(np.full(len(PIECES), 50)))
    word = b"".join(rng.choice(alphabet, length))[:length]
    log_likelihood, counts = forward_backward(word, weights)
    actual_log_likelihoods, actual_counts = compute_likelihoods_and_counts(
        [word, word], weights, 2048
    )
    assert actual_log_likelihoods == pytest.approx(
        [log_likelihood, log_likelihood], abs=1e-7
    )
    assert actual_counts == pytest.approx(2 * counts, abs=1e-4)


def test_distinguishes_many_languages(spark):
    rows = [
        (doc_id, letter * 3, letter)
        for doc_id, letter in enumerate("cdefghijklmnopqrstu")
    ]
    docs_df = make_corpus_df(spark, rows, LABELLED_SCHEMA)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df, PIECES, iterations=1)
    )
    assert sorted(row[:2] for row in predictions_df.collect()) == [
        row[::2] for row in rows
    ]


def test_edge_case_rows_have_well_defined_predictions(spark):
    examples = [
        ("abab ab", "aa"),
        ("xy xyx", "xx"),
        ("ñ ñ", "n1"),
        ("ñ ñ", "n2"),
        ("xy", None),
    ]
    examples += [(None, "aa"), ("", "xx")]
    model = fit_language_model(
        make_corpus_df(spark, [(1, *row) for row in examples], LABELLED_SCHEMA), PIECES
    )
    assert model.languages == ["aa", "n1", "n2", "xx"]
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)

    texts = [None, "", "12 ?!", "ba", "ba", "ab " * 20_000 + "xy" * 200_000, "ñ"]
    rows = [(None, text, "n2") for text in texts]
    actual = identify_languages(
        make_corpus_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "xx",
        "n1",
    ]
    assert [actual[i].score for i in (0, 1, 2, 5, 6)] == pytest.approx(
        [0, 0, 0, 1, 0.5]
    )


def test_language_is_undetermined_without_labels(spark):
    model = fit_language_model(make_corpus_df(spark, [], LABELLED_SCHEMA), PIECES)
    assert identify_languages(make_corpus_df(spark, [(1, "ab")]), model).collect() == [
        (1, "und", 0.0)
    ]
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []


def test_held_out_accuracy_meets_target(spark, medium_dir):
    documents = stored(medium_dir, "documents")
    actual = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in actual if row.held_out
    ]
    assert np.mean(is_correct) >= 0.97
