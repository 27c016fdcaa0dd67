import math

import numpy as np
import pytest

from callcast.plans import forest, logistic, reports
from callcast.sources.store import JobOutputs
from tests.plain_models import (
    PREDICTOR_COLUMNS,
    ReferenceLogisticRegression,
    load_usable_calls,
)
from tests.support import (
    add_file,
    brute_force_auc,
    make_call,
    collect_sorted_rows,
    run_sql,
    stop_before_writing,
    write_tables,
)

STAGES = (
    "features",
    "unusable_calls",
    "splits",
    "logistic_model",
    "forest_model",
    "predictions",
    "roc_curve",
)


def written(spark, out_dir, table_name):
    return JobOutputs(spark, out_dir).table(table_name).read().toPandas()


def test_report_matches_saved_predictions_and_both_models_discriminate_classes(
    spark, medium_data, tmp_path
):
    report = collect_sorted_rows(
        reports.model_report(spark, medium_data, str(tmp_path))
    )
    features, unusable, splits, _, _, predictions, curve = (
        written(spark, tmp_path, name) for name in STAGES
    )
    assert (
        sorted(features.call_id) == sorted([*unusable.call_id, *splits.call_id])
        and len(features) == 15_000
    )
    assert set(splits.call_id) == set(load_usable_calls(medium_data).call_id)
    assert sorted(predictions.call_id) == sorted(splits.call_id[splits.split == "test"])
    assert set(curve.cutoff) == {math.inf, *predictions.probability}
    assert report == [
        (label, len(group), (group.probability > 0.6).sum(), (group.votes > 250).sum())
        for label, group in predictions.groupby("actual_results")
    ]
    fpr, tpr = (np.array(flagged) / n for _, n, *flagged in report)
    assert (tpr - fpr >= 0.3).all()

    test = splits.merge(predictions)
    reference = ReferenceLogisticRegression(
        splits[splits.split == "train"],
        [*PREDICTOR_COLUMNS, "core_ticket_already_open"],
    )
    assert np.allclose(test.probability, reference.probability(test), atol=1e-4, rtol=0)


def test_interrupted_report_resumes_only_with_same_inputs_and_parameters(
    spark, awkward_data, tmp_path
):
    data_dir = write_tables(
        tmp_path, calls=run_sql("SELECT * FROM calls", awkward_data)
    )
    out_dir = str(tmp_path / "out")
    with stop_before_writing("forest_model"):
        reports.model_report(spark, data_dir, out_dir, trees=8)
    resumed = collect_sorted_rows(
        reports.model_report(spark, data_dir, out_dir, trees=8)
    )
    assert resumed == collect_sorted_rows(
        reports.model_report(spark, data_dir, trees=8)
    )
    assert [
        len(JobOutputs(spark, out_dir).table(name).versions()) for name in STAGES
    ] == [1] * len(STAGES)

    with pytest.raises(ValueError, match="cannot be known for a new call"):
        logistic.score_with_saved_model(spark, data_dir, out_dir)
    with pytest.raises(ValueError, match="use a new folder"):
        reports.model_report(spark, data_dir, out_dir, seed=1, trees=8)
    add_file(data_dir, "calls", [make_call(9_999)])
    with pytest.raises(ValueError, match="use a new folder"):
        reports.model_report(spark, data_dir, out_dir, trees=8)


def test_roc_report_matches_saved_probabilities(spark, medium_data, tmp_path):
    curve = reports.logistic_roc_report(spark, medium_data, str(tmp_path)).toPandas()
    scored = written(spark, tmp_path, "probabilities")
    assert sorted(curve.cutoff) == sorted({math.inf, *scored.probability})
    for points in (curve, written(spark, tmp_path, "operating_points")):
        flagged = scored.probability.to_numpy() >= points.cutoff.to_numpy()[:, None]
        assert (points.tp == flagged[:, scored.core_topic == 1].sum(axis=1)).all()
        assert (points.tn == (~flagged[:, scored.core_topic == 0]).sum(axis=1)).all()
    [auc] = written(spark, tmp_path, "against_chance").auc
    assert 0.73 < auc < 0.81 and auc == pytest.approx(
        brute_force_auc(scored.probability, scored.core_topic)
    )


def test_cutoffs_are_tuned_on_test_split_saved_and_evaluated_on_validation_split(
    spark, medium_data, tmp_path
):
    report = reports.validation_report(spark, medium_data, str(tmp_path)).collect()
    scores = written(spark, tmp_path, "scores")
    saved_models = {
        "glm": logistic.load_model(spark, str(tmp_path)),
        "rf": forest.load_model(spark, str(tmp_path)),
    }
    assert sorted(row[:2] for row in report) == [
        (m, split) for m in ("glm", "rf") for split in ("test", "validate")
    ]

    def get_scores_by_class(model_name, split):
        split_scores = scores[scores.split == split]
        return (
            split_scores[model_name][split_scores.core_topic == label].to_numpy()
            for label in (1, 0)
        )

    for row in report:
        positives, negatives = get_scores_by_class(row.model_name, "test")
        valid_cutoffs = [
            cutoff
            for cutoff in (math.inf, *positives, *negatives)
            if 4 * (negatives >= cutoff).sum() <= len(negatives)
        ]
        assert (
            row.cutoff
            == max(valid_cutoffs, key=lambda c: ((positives >= c).sum(), c))
            == saved_models[row.model_name].cutoff
        )
        positives, negatives = get_scores_by_class(row.model_name, row.split)
        tp = (positives >= row.cutoff).sum()
        fp = (negatives >= row.cutoff).sum()
        assert (row.tp, row.fp, row.tn, row.fn) == (
            tp,
            fp,
            len(negatives) - fp,
            len(positives) - tp,
        )
        assert row.n == len(positives) + len(negatives)
        assert 0.60 <= row.auc <= 0.76 and fp < 0.35 * len(negatives)

    predictions = (
        logistic.score_with_saved_model(spark, medium_data, str(tmp_path))
        .dropna()
        .toPandas()
    )
    assert (
        predictions.flagged == (predictions.probability >= saved_models["glm"].cutoff)
    ).all()


@pytest.mark.usefixtures("coalescing")
def test_both_models_handle_high_cardinality_call_source(spark, medium_data, tmp_path):
    high_cardinality_sql = "SELECT * REPLACE ('source ' || row_number() OVER (ORDER BY call_id) % 5000 AS call_source) FROM calls"
    data_dir = write_tables(tmp_path, calls=run_sql(high_cardinality_sql, medium_data))
    calls = load_usable_calls(data_dir)
    source_terms_df = (
        logistic.fit_logistic(spark, data_dir)
        .where("term LIKE 'call_source=%'")
        .dropna()
    )
    assert source_terms_df.count() == calls.call_source.nunique() - 1 > 4_990
    report_df = reports.model_report(spark, data_dir, trees=20, max_depth=4)
    assert sum(row.n for row in report_df.collect()) == pytest.approx(
        0.3 * len(calls), abs=1
    )
    assert (
        forest.fit_forest(spark, data_dir, trees=20, max_depth=4)
        .where("size(left_levels) > 1000")
        .count()
    )


@pytest.mark.usefixtures("coalescing")
def test_extra_columns_available_at_call_time_become_predictors(
    spark, small_data, tmp_path
):
    predictions = reports.train_with_extra_columns(
        spark, small_data, str(tmp_path), trees=20, max_depth=4
    ).toPandas()
    hotels = run_sql(
        "SELECT hotel_id, property_type FROM hotels WHERE property_type IS NOT NULL",
        small_data,
    )
    calls = (
        load_usable_calls(small_data)
        .merge(hotels.to_pandas())
        .assign(call_hour=lambda pdf: pdf.call_start_time.dt.hour)
    )
    scored = calls.merge(predictions)
    predictor_names = [*PREDICTOR_COLUMNS, "property_type", "call_hour"]
    assert (
        len(scored) == len(calls) == len(predictions)
        and scored.votes.between(0, 20).all()
    )
    reference = ReferenceLogisticRegression(
        scored[scored.split == "train"], predictor_names
    )
    assert np.allclose(scored.probability, reference.probability(scored), atol=1e-4)

    saved_model = forest.load_model(spark, str(tmp_path))
    assert [
        predictor.name for predictor in saved_model.predictors
    ] == predictor_names and saved_model.settings.predictors_per_split == 3
    test_by_class = scored[scored.split == "test"].groupby("core_topic")
    expected = [
        (label, len(group), (group.probability > 0.6).sum(), (group.votes > 10).sum())
        for label, group in test_by_class
    ]
    assert (
        collect_sorted_rows(JobOutputs(spark, tmp_path).table("comparison").read())
        == expected
    )
