import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit, unhex

from callcast.llm.arrays import chunk_slices
from callcast.llm.rows import sample_labelled_docs
from callcast.llm.text import Words, shingle_sets, text_column
from callcast.runtime import create_small_dataframe
from tests.llm.corpus import make_documents_df
from tests.support import collect_sorted_rows

TEXTS = strategies.lists(
    strategies.text("aaaaAbÉé\x00 \n\x0b ", max_size=60), min_size=1, max_size=6
)


def plain_words(text):
    return re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    word_hashes = Words.of(pa.array(["cut off", *texts])[1:]).hashes
    expected = [plain_words(text) for text in texts]
    assert word_hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(word_hashes.values.tolist(), sum(expected, []), strict=True))
    assert len(pairs) == len(set(word_hashes.values)) == len(set(sum(expected, [])))


@settings(database=None, deadline=None)
@given(TEXTS)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    shingle_hashes = shingle_sets(pa.array(texts), 3)
    actual = [
        set(row) for row in np.split(shingle_hashes.values, shingle_hashes.bounds[1:-1])
    ]
    expected = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for words in map(plain_words, texts)
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_chunks_cover_all_rows_and_only_single_row_chunks_exceed_the_limit():
    assert list(chunk_slices(np.array([4, 6, 30, 1, 9, 1]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_text_column_replaces_invalid_utf8(spark):
    # These bytes are deliberately invalid UTF-8.
    text = unhex(lit("61ff62")).cast("string")
    round_tripped = text_column(
        lambda texts: pa.array(texts.to_pylist()), text, "string"
    )
    assert spark.range(1).select(round_tripped).first()[0] == "a�b"


def test_labelled_sample_is_bounded_deterministic_and_limited_to_existing_documents(
    spark,
):
    docs_df = make_documents_df(spark, ["text"] * 500)
    labels_df = create_small_dataframe(
        spark,
        [(None, 1), (3, None), *((n, n % 2) for n in range(4, 5_000))],
        "doc_id long, y int",
    )
    sample = collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df, "y", 20), "doc_id", "label"
    )
    assert len(sample) == 20 and all(label == doc_id % 2 for doc_id, label in sample)
    assert (
        collect_sorted_rows(
            sample_labelled_docs(
                docs_df.repartition(2), labels_df.repartition(5), "y", 20
            ),
            "doc_id",
            "label",
        )
        == sample
    )
