import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from callcast.llm import jobs
from callcast.llm.arrays import RaggedArray, lengths_to_offsets
from callcast.llm.attention import Architecture, Network, quick_exp
from callcast.llm.language_model import (
    BpeTokenizer,
    fit_language_model,
    overlapping_windows,
    store_encoded,
)
from callcast.llm.rows import to_keyed_rows
from callcast.llm.token_classes import context_classes, frequency_classes
from callcast.llm.unigrams import count_words, unigram_scores
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted_rows, run_sql

TINY_ARCHITECTURE = Architecture(
    inputs=9, classes=5, width=4, hidden=6, window=7, overlap=2
)


@pytest.fixture(scope="module")
def subwords():
    return BpeTokenizer()


@pytest.fixture
def network():
    n_params = len(TINY_ARCHITECTURE.initial(np.full(5, 0.2), 0))
    return Network(TINY_ARCHITECTURE, np.random.default_rng(0).normal(0, 0.7, n_params))


def compute_reference_unigram_scores(texts, train_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs = rng.integers(9, size=(3, 7))
    targets = rng.integers(5, size=(3, 5))
    mask = rng.random((3, 5)) < 0.8

    def loss(delta):
        return -(
            Network(
                TINY_ARCHITECTURE, network.parameters + delta, np.exp
            ).log_probabilities(inputs, targets)
            * mask
        ).sum()

    exact_network = Network(TINY_ARCHITECTURE, network.parameters, np.exp)
    exact_network.backward(inputs, targets, mask)
    numeric_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.parameters))
    ]
    assert np.allclose(exact_network.gradient, numeric_gradient, atol=1e-6)
    network.backward(inputs, targets, mask)
    assert np.linalg.norm(network.gradient - numeric_gradient) < 0.05 * np.linalg.norm(
        numeric_gradient
    )


def test_quick_exp_is_monotonic_and_approximates_exp():
    exponents = np.linspace(-40, 40, 20_001, dtype=np.float32)
    approximations = quick_exp(exponents.copy())
    ratios = approximations / np.exp(exponents)
    assert (
        (np.diff(approximations) > 0).all()
        and 0.9999 < ratios.min()
        and ratios.max() < 1.062
    )


def test_predictions_are_normalized_and_causal(network):
    inputs = np.array([[1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 4, 8, 6, 7]])
    log_probs = np.stack(
        [
            network.log_probabilities(inputs, np.full((2, 5), target))
            for target in range(5)
        ]
    )
    assert np.allclose(np.exp(log_probs).sum(axis=0), 1)
    assert np.isclose(log_probs[:, 0], log_probs[:, 1]).all(axis=0).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_scores_are_finite_with_extreme_weights(network):
    scaled_network = Network(
        TINY_ARCHITECTURE, 30 * network.parameters.astype(np.float32)
    )
    assert np.isfinite(
        scaled_network.log_probabilities(
            np.array([[1, 2, 3, 4, 5, 6, 7]]), np.arange(5)[None]
        )
    ).all()


def test_windows_score_each_token_once_without_crossing_documents():
    lengths = [1, 5, 6, 23]
    windows, target_counts = overlapping_windows(
        RaggedArray(np.arange(1, 36), lengths_to_offsets(lengths)),
        TINY_ARCHITECTURE,
        end=0,
    )
    targets = [
        window[3 : 3 + count]
        for window, count in zip(windows, target_counts.values, strict=True)
    ]
    assert (
        np.concatenate(targets).tolist() == list(range(1, 36))
        and target_counts.sums().tolist() == lengths
    )
    assert windows[2:4].tolist() == [
        [0, 0, 0, 7, 8, 9, 10, 11],
        [9, 10, 11, 12, 0, 0, 0, 0],
    ]


def test_assigns_frequent_tokens_to_singleton_classes():
    assert frequency_classes(np.array([50, 20, 3, 3, 2, 2, 1, 1]), 4).tolist() == [
        0,
        1,
        2,
        2,
        3,
        3,
        3,
        3,
    ]


def test_clusters_tokens_with_similar_preceding_context():
    bigram_counts = np.array(
        [[9, 1, 0, 0], [0, 0, 5, 5], [4, 1, 0, 0], [0, 0, 2, 3], [0, 0, 0, 0]], float
    )
    first, second, similar_to_first, similar_to_second, unseen = context_classes(
        bigram_counts, np.array([0, 0, 1, 1, 1])
    )
    assert first == similar_to_first != second == similar_to_second and unseen == 1
    assert set(context_classes(np.ones((4, 4)), np.array([0, 1, 2, 2]))) == {0, 1, 2}


def test_subwords_decode_to_lowercased_text_and_untrained_model_is_uniform(
    odd_documents, subwords
):
    encoded_df = store_encoded(
        odd_documents.withColumn("original", col("text")), subwords
    )
    model = fit_language_model(encoded_df.limit(0), subwords)
    rows = encoded_df.select("original", "subwords", model.score("subwords")).collect()
    id_to_token = {rank: token for token, rank in subwords.ranks.items()} | {
        subwords.end: b"<end>"
    }
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, packed_ids, score in rows:
        ids = np.frombuffer(packed_ids, subwords.id_type).tolist()
        assert (
            b"".join(map(id_to_token.get, ids))
            == b" ".join([b"", *(text or "").encode().lower().split()]) + b"<end>"
        )
        assert score / len(ids) == pytest.approx(
            -math.log10(len(id_to_token)), rel=0.01
        )


def test_model_learns_dependency_that_requires_attention(spark, subwords):
    # The last word of each phrase repeats the word two positions earlier.
    rng = random.Random(0)
    words = "red blue green black white dog cat house".split()
    texts = [
        " ".join(f"if {word} then {word}" for word in rng.choices(words, k=50))
        for _ in range(3_000)
    ]
    model = fit_language_model(
        store_encoded(make_documents_df(spark, texts).repartition(2), subwords),
        subwords,
    )
    assert np.allclose(np.bincount(model.classes, np.exp(model.log_shares)), 1)
    test_df = make_documents_df(
        spark,
        ["if red then red if dog then dog", "if red then dog if dog then red"] * 2,
    ).coalesce(1)
    match_score, mismatch_score, *duplicate_scores = (
        score
        for (score,) in test_df.select(model.score(subwords.encode("text"))).collect()
    )
    assert match_score > mismatch_score + 1 and duplicate_scores == pytest.approx(
        [match_score, mismatch_score]
    )


@pytest.mark.parametrize("max_common", [1, 100, 10**9])
def test_edge_case_unigram_scores_are_independent_of_broadcast_size(
    spark, odd_documents, max_common
):
    train_texts = [generate_text(seed, 80) for seed in range(10)] + [None]
    docs_df = to_keyed_rows(odd_documents, "doc_id", "text")
    scores_df = (
        unigram_scores(
            docs_df, count_words(make_documents_df(spark, train_texts)), max_common
        )
        .drop("id")
        .distinct()
    )
    rows = (
        docs_df.select("digest", "text")
        .join(scores_df, "digest")
        .drop("digest")
        .collect()
    )
    expected = compute_reference_unigram_scores([row.text for row in rows], train_texts)
    assert len(rows) == len(EDGE_CASE_ROWS) and [row[1:] for row in rows] == list(
        map(pytest.approx, expected)
    )


def test_job_excludes_held_out_documents_from_training(spark, small_data):
    ids, texts = zip(
        *collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", small_data)),
        strict=True,
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    expected = compute_reference_unigram_scores(
        texts,
        [
            text
            for text, is_held_out in zip(texts, held_out, strict=True)
            if not is_held_out
        ],
    )
    rows = jobs.language_model_scores(spark, small_data).sort("doc_id").collect()
    assert [row.held_out for row in rows] == held_out
    assert [row[2:6] for row in rows] == list(map(pytest.approx, expected))
    assert (
        all(row.score < 0 for row in rows)
        and np.median([row.perplexity for row in rows if row.held_out]) < 400
    )
