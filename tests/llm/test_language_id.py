import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from callcast.llm import jobs
from callcast.llm.language_id import (
    NUM_FEATURES,
    FtrlConfig,
    fit_language_identifier,
    count_ngrams,
    tf_idf,
)
from callcast.runtime import create_small_dataframe
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import collect_sorted_rows, run_sql

SYLLABLES = {
    "latin": ("ka", "lo", "mi", "ren"),
    "cyrillic": ("да", "ни", "жу", "бр"),
    "han": ("山", "水", "人", "口"),
}


def make_examples_df(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


def collect_predictions(docs_df, model):
    return collect_sorted_rows(
        docs_df.select("doc_id", model.predict("text").alias("best")).select(
            "doc_id", "best.*"
        )
    )


def test_counts_ngrams_per_text():
    texts = pa.array(["Éab, ÉAB!", "", "7", "a", "banana split"])
    normalized_texts = ["éab éab ", "", "", "a ", "banana split "]
    ngrams, counts = count_ngrams(texts)
    for text_counts, text in zip(
        np.split(counts, ngrams.bounds[1:-1]), normalized_texts, strict=True
    ):
        expected = Counter(
            text[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(text) - size + 1)
        )
        assert sorted(text_counts) == sorted(expected.values())
    assert (tf_idf(texts, np.ones(NUM_FEATURES))[1] ** 2).sum() == pytest.approx(3)


def test_learns_rare_language_and_handles_edge_case_texts(spark, odd_documents):
    class_sizes = {"latin": 2_000, "cyrillic": 60, "han": 8}
    rows = [
        (lang, generate_text(seed, 20, SYLLABLES[lang]))
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    train_df = make_examples_df(
        spark,
        [*rows, *[rows[0]] * 1_000, (None, "text"), ("none", None), ("digits", "123")],
    )
    model = fit_language_identifier(train_df, max_examples=90)
    assert model.languages == sorted(class_sizes)
    test_df = make_documents_df(
        spark,
        [
            *(
                generate_text(-5, 6, syllables).upper()
                for syllables in SYLLABLES.values()
            ),
            "1 + 2 = €3",
        ],
    )
    assert [language for _, language, _ in collect_predictions(test_df, model)] == [
        *SYLLABLES,
        "und",
    ]
    predictions = collect_predictions(odd_documents, model)
    assert (
        len(predictions) == 11
        and predictions[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
        and predictions[3][1] == "latin"
    )
    assert (
        fit_language_identifier(
            train_df, max_examples=90, ftrl=FtrlConfig(l1=0.3)
        ).weights.size
        < model.weights.size
    )


def test_temperature_scaling_calibrates_scores_to_label_noise(spark):
    languages = ["latin", "cyrillic"]
    rows = [
        (
            languages[(seed + (seed % 10 < 2)) % 2],
            generate_text(seed, 15, SYLLABLES[languages[seed % 2]]),
        )
        for seed in range(1_500)
    ]
    model = fit_language_identifier(make_examples_df(spark, rows))
    scores = [
        score
        for _, _, score in collect_predictions(
            make_documents_df(spark, [text for _, text in rows[:200]]), model
        )
    ]
    assert np.mean(scores) == pytest.approx(0.8, abs=0.06)


def test_job_predicts_language_of_held_out_documents(spark, medium_data):
    labels = run_sql("SELECT doc_id, lang FROM documents", medium_data).to_pandas()
    result = jobs.predicted_languages(spark, medium_data).toPandas().merge(labels)
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.doc_id
    ]
    assert len(result) == len(labels) and result.score.between(0, 1).all()
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98
