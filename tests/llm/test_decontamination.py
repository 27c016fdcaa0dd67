import numpy as np
import pyarrow as pa
import pytest

from callcast.llm import decontamination, jobs
from callcast.llm.decontamination import (
    ItemIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from callcast.llm.simhash import HammingIndex, fingerprints, cumulative_bit_counts
from callcast.llm.text import Words
from callcast.runtime import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, make_documents_df, replace_words, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def leaks(items, texts):
    matches = ItemIndex(pa.array(items), LeakSearchConfig()).leaks(pa.array(texts))
    return list(zip(*(column.tolist() for column in matches.values()), strict=True))


@pytest.mark.parametrize("size", [1, 8, 255])
def test_sliding_window_simhash_is_bitwise_majority_of_word_hashes(size):
    hashes = np.random.default_rng(0).integers(1 << 64, size=1_500, dtype=np.uint64)
    bits = (
        np.lib.stride_tricks.sliding_window_view(hashes, size)[:, :, None]
        >> np.arange(64, dtype=np.uint64)
        & 1
    )
    expected = (
        (2 * bits.sum(axis=1) > size).astype(np.uint64)
        << np.arange(64, dtype=np.uint64)
    ).sum(axis=1)
    bit_counts = cumulative_bit_counts(hashes)
    assert (
        fingerprints(bit_counts[size:] - bit_counts[:-size], size) == expected
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    stored = rng.integers(1 << 64, size=50, dtype=np.uint64)
    bit_flips = np.packbits(rng.random((3_000, 64)) < rng.random((3_000, 1)) / 4).view(
        np.uint64
    )
    queries = np.repeat(stored, 60) ^ bit_flips
    actual = {
        pair
        for batch in HammingIndex(stored, radius).near(queries)
        for pair in zip(*batch, strict=True)
    }
    assert actual == set(
        zip(
            *np.nonzero(np.bitwise_count(queries[:, None] ^ stored) <= radius),
            strict=True,
        )
    )


def test_reports_exact_match_spans_for_any_item_length():
    items = [
        generate_text(n_words, n_words)
        for n_words in [*range(5, 70), 254, 255, 256, 900]
    ]
    texts = [
        f"{generate_text(-1, n)} \"{item.upper().replace(' ', ',\n', 2)}\"!"
        for n, item in enumerate(items)
    ]
    assert leaks(items, texts) == [
        (n, n, n, n + len(item.split()) - 1, 1.0) for n, item in enumerate(items)
    ]


def test_computes_weighted_similarity_for_edited_items_and_ignores_fragments():
    def compute_overlap_weight(left, right):
        shingle_sets = (
            {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
            for words in (left.split(), right.split())
        )
        return sum(len("".join(shingle)) for shingle in set.intersection(*shingle_sets))

    items = [generate_text(seed, 50) for seed in range(100)]
    texts = [replace_words(item, n % 50) for n, item in enumerate(items)]
    matches = leaks(items, texts)
    assert len(matches) >= 95
    assert [leak[4] for leak in matches] == [
        compute_overlap_weight(items[n], texts[n])
        / compute_overlap_weight(items[n], items[n])
        for n, *_ in matches
    ]
    halves = [" ".join(half) for half in (items[0].split()[:25], items[0].split()[25:])]
    assert leaks(items, [*halves, " ".join(sorted(items[1].split()))]) == []


def find_leaks_brute_force(items, texts):
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def sum_weights(shingles):
        return sum(len("".join(shingle)) for shingle in shingles)

    for text_idx, words in enumerate(map(str.split, texts)):
        for item_idx, item_words in enumerate(map(str.split, items)):
            item_shingles, spans = get_shingles(item_words), [
                (max(stop - len(item_words), 0), stop) for stop in range(len(words) + 1)
            ]
            start, stop = max(
                spans,
                key=lambda span: sum_weights(
                    item_shingles & get_shingles(words[slice(*span)])
                ),
            )
            if (
                similarity := sum_weights(
                    item_shingles & get_shingles(words[start:stop])
                )
                / sum_weights(item_shingles)
            ) >= 0.8:
                yield text_idx, item_idx, start, stop - 1, similarity


@pytest.mark.parametrize("length", [15, 19, 24, 30, 38, 48, 55, 60])
def test_finds_all_trimmed_or_edited_copies_meeting_threshold(length):
    # The items and their modified copies are synthetic test data.
    for seed in range(10):
        item = generate_text(seed, length)
        trim = length // 10
        mid = length // 2
        words = item.split()
        copies = [
            words[:-trim],
            words[trim:],
            words[1:-trim],
            replace_words(item, mid).split(),
        ]
        copies += [
            words[:mid] + words[mid + 1 :],
            [*words[:mid], "added", *words[mid:]],
        ]
        texts = [
            f"{generate_text(100, 20)} {' '.join(copy)} {generate_text(101, 20)}"
            for copy in copies
        ]
        assert leaks([item], texts) == list(find_leaks_brute_force([item], texts)) != []


def test_counts_duplicate_and_shared_shingles_once_across_batches(monkeypatch):
    monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    items = [" ".join(rng.choice(["a", "long"], length)) for length in range(5, 25)]
    texts = [" ".join(rng.choice(["a", "long"], length)) for length in range(50)]
    assert leaks(items, texts) == list(find_leaks_brute_force(items, texts))


@pytest.mark.parametrize(("threshold", "radius"), [(0.7, 12), (0.8, 10), (0.9, 7)])
def test_radius_is_derived_from_threshold_and_covers_all_item_windows(
    threshold, radius
):
    item = pa.array([generate_text(1, 80)])
    [(size, index, _)] = ItemIndex(item, LeakSearchConfig(threshold)).windows
    bit_counts = cumulative_bit_counts(Words.of(item).hashes.values)
    window_hashes = fingerprints(bit_counts[size:] - bit_counts[:-size], size)
    assert (
        index.radius == radius
        and size > 5
        and len(index.stored) < len(window_hashes) / 2
    )
    assert {
        i for query_indices, _ in index.near(window_hashes) for i in query_indices
    } == set(range(len(window_hashes)))


def test_candidates_include_heavily_edited_copy_but_not_unrelated_text():
    # The copy is synthetic test data with an edit in every window.
    index = ItemIndex(pa.array([generate_text(1, 200)]), LeakSearchConfig())
    edited = replace_words(generate_text(1, 200), *range(0, 200, 5))
    edited_hits, unrelated_hits = (
        index._candidates(Words.of(pa.array([text])).hashes)[0]
        for text in (edited, generate_text(2, 200))
    )
    assert len(edited_hits) == 196 and len(unrelated_hits) == 0
    assert leaks([generate_text(1, 200)], [edited]) == []


@pytest.mark.parametrize("vocabulary", [4, 12, 1_000])
def test_finds_reordered_items_meeting_threshold(vocabulary):
    # The items and their modified copies are synthetic test data.
    rng = np.random.default_rng(vocabulary)
    for length in range(10, 90, 4):
        words = np.array(
            [
                f"{'w' * (word_id % 9)}{word_id}"
                for word_id in rng.integers(vocabulary, size=length)
            ]
        )
        splits = [
            np.split(words, np.sort(rng.integers(length, size=i % 5)))
            for i in range(15)
        ]
        items = [" ".join(words)]
        texts = [" ".join(np.concatenate(segments[::-1])) for segments in splits]
        assert leaks(items, texts) == list(find_leaks_brute_force(items, texts)) != []


def test_job_flags_documents_containing_benchmark_items(spark, medium_data):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    actual = jobs.benchmark_leaks(spark, medium_data).toArrow()
    assert len(actual) == 1_000
    assert_same_rows(
        actual.filter(actual["contaminated"]).select(["doc_id"]),
        run_sql(exact_match_sql, medium_data),
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=700)]
)
def test_handles_edge_cases_with_single_or_sharded_index(spark, odd_documents, search):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "x" * 100),
        (4, suffix),
        (5, generate_text(6, 20)),
        (5, generate_text(6, 20)),
        (None, generate_text(8, 9)),
    ]
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    rows = find_leaks(odd_documents, benchmark_df, search=search).collect()
    assert len(rows) == odd_documents.count()
    assert sorted(
        ((row.doc_id, *map(tuple, row.leaks)) for row in rows if row.leaks), key=str
    ) == [
        (4, (1.0, 4, 179_970, 179_999)),
        (6, (1.0, 5, 0, 19)),
        (6, (1.0, 5, 0, 19)),
        (None, (1.0, None, 0, 8)),
    ]
    clean_df = drop_contaminated(odd_documents, benchmark_df, search=search)
    assert clean_df.columns == odd_documents.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(clean_df, "doc_id")] == [
        1,
        2,
        3,
        5,
        6,
        9,
        None,
    ]


def test_empty_benchmark_drops_no_documents(spark):
    benchmark_df = create_small_dataframe(spark, [], "item_id long, text string")
    assert (
        drop_contaminated(make_documents_df(spark, ["a b"]), benchmark_df).count() == 1
    )
