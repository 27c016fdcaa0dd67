import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from callcast.llm import jobs
from callcast.llm.boosting import fit_boosted_trees, fit_isotonic
from callcast.llm.toxicity import THRESHOLD, fit_toxicity
from callcast.llm.toxicity_features import Lexicon, features
from callcast.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_documents_df,
    generate_toxic_text,
    generate_text,
    write_corpus,
)
from tests.support import brute_force_auc, collect_sorted_rows, run_sql


def make_examples_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, label int")


def test_boosted_trees_learn_a_feature_interaction():
    feature_matrix = np.random.default_rng(0).random((3_000, 4))
    labels = ((feature_matrix[:, 0] > 0.6) & (feature_matrix[:, 2] < 0.5)).astype(int)
    margins = fit_boosted_trees(feature_matrix[:2_000], labels[:2_000]).margins(
        feature_matrix[2_000:]
    )
    assert ((margins > 0) == labels[2_000:]).mean() > 0.98


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(1)
    scores = rng.integers(12, size=150)
    labels = rng.random(150) < scores / 14
    interval_means = {
        (i, j): labels[(scores >= i) & (scores <= j)].mean()
        for i in range(12)
        for j in range(i, 12)
    }
    expected = [
        max(min(interval_means[i, j] for j in range(k, 12)) for i in range(k + 1))
        for k in range(12)
    ]
    assert np.allclose(np.interp(range(12), *fit_isotonic(scores, labels)), expected)


def test_features_match_hand_computed_values():
    # The insults are synthetic test data.
    texts = pa.array(
        ["YOU are an id1ot!!", "you", "idiot, sooo far from any of you", ""]
    )
    actual = features(texts, Lexicon(pd.Index(np.array([], np.int64)), np.array([])))
    assert actual["insults_density"].tolist() == [1 / 4, 0, 1 / 7, 0]
    assert actual["aimed_at_reader"].tolist() == [1, 0, 0, 0]
    rates = [
        actual[f"{name}_rate"][0]
        for name in ("capitals", "punctuation", "exclamations", "masked_letters")
    ]
    assert rates == [3 / 19, 2 / 19, 2 / 19, 1 / 19] and actual[
        "stretched_letters_rate"
    ].tolist() == [0, 0, 1 / 32, 0]


def test_model_learns_new_insults_without_overfitting_to_duplicated_text(
    spark, odd_documents
):
    rows = [(generate_text(seed, 64), 0) for seed in range(300)] + [
        (generate_toxic_text(seed), 1) for seed in range(300, 380)
    ]
    rows += [(f"{generate_text(999, 60)} zuxwad zuxwad", 1)] * 200 + [
        (None, 1),
        ("no label", None),
        ("stray label", 7),
    ]
    model = fit_toxicity(make_examples_df(spark, rows), max_examples=350)
    toxic_texts = [
        generate_toxic_text(1_000),
        generate_toxic_text(1_001).replace("grob", "GR0B"),
    ]
    test_df = make_documents_df(
        spark, [*toxic_texts, generate_text(1_002, 64), generate_text(999, 60)]
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            test_df.select("doc_id", model.score("text").alias("score"))
        )
    ]
    assert min(scores[:2]) > THRESHOLD and max(scores[2:]) < 0.1

    edge_case_rows = collect_sorted_rows(
        odd_documents.select("doc_id", model.score("text").alias("score"))
    )
    assert (
        len(edge_case_rows) == 11
        and edge_case_rows[:3] == [(1, 0), (2, 0), (3, 0)]
        and all(0 <= score <= 1 for _, score in edge_case_rows)
    )


@pytest.mark.parametrize("size", [1, 30])
def test_nothing_is_flagged_without_toxic_training_examples(spark, size):
    model = fit_toxicity(
        make_examples_df(spark, [(generate_text(seed, 20), 0) for seed in range(size)])
    )
    assert (
        make_documents_df(spark, [generate_toxic_text(1)])
        .select(model.score("text"))
        .first()[0]
        < 0.01
    )


def test_holdout_has_high_auc_and_precision_without_label_leakage(
    spark, medium_data, tmp_path
):
    scored = jobs.toxicity_scores(spark, medium_data).toPandas()
    labelled = run_sql("FROM labels", medium_data).to_pandas().merge(scored)
    holdout = labelled[labelled.held_out]
    assert len(scored) == 1_000 and (scored.predicted == (scored.score >= 0.7)).all()
    assert (
        brute_force_auc(holdout.score, holdout.toxic) > 0.9
        and holdout[holdout.predicted == 1].toxic.mean() > 0.9
    )

    flipped_labels = zip(
        labelled.doc_id,
        labelled.quality,
        labelled.toxic.mask(labelled.held_out, 1 - labelled.toxic),
    )
    docs = collect_sorted_rows(
        run_sql("SELECT doc_id, text, 'xx' FROM documents", medium_data)
    )
    rescored = jobs.toxicity_scores(
        spark, write_corpus(tmp_path, docs, flipped_labels)
    ).toPandas()
    assert (
        rescored.sort_values("doc_id").score.tolist()
        == scored.sort_values("doc_id").score.tolist()
    )
