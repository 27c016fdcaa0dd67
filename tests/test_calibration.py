import numpy as np
import pytest

from callcast.operators.calibration import calibrate, isotonic_steps
from callcast.operators.roc import labelled_scores
from callcast.plans import curves
from callcast.runtime import create_small_dataframe
from tests.support import add_file, assert_same_rows, collect_sorted_rows, run_sql


def fit_reference_isotonic(scores, labels):
    """Return the distinct scores and their isotonic fit, using the pool adjacent violators algorithm (PAVA)."""
    pools = []
    for score in np.unique(scores):
        pools.append(
            np.array([labels[scores == score].sum(), (scores == score).sum(), 1])
        )
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return np.unique(scores), np.concatenate(
        [
            [n_positives / n_rows] * int(n_scores)
            for n_positives, n_rows, n_scores in pools
        ]
    )


def test_recalibration_matches_reference_and_saved_mappings_need_no_labels(
    spark, small_data, tmp_path
):
    recalibrated_df = curves.recalibrate_scores(
        spark, small_data, str(tmp_path / "out")
    )
    labels = run_sql("SELECT call_id, core_topic FROM calls", small_data).to_pandas()
    actual = recalibrated_df.toPandas().merge(labels, how="left")
    assert (
        actual.is_training.equals(actual.core_topic.isin([0, 1]))
        and actual.model_name.nunique() == 3
    )
    for _, group in actual.groupby("model_name"):
        thresholds, fitted = fit_reference_isotonic(
            group.score[group.is_training], group.core_topic[group.is_training]
        )
        assert np.allclose(
            group.probability,
            fitted[
                np.maximum(np.searchsorted(thresholds, group.score, "right") - 1, 0)
            ],
        )

    add_file(tmp_path, "call_scores", run_sql("FROM call_scores", small_data))
    reapplied_df = curves.recalibrate_with_saved_mappings(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_same_rows(reapplied_df, recalibrated_df.drop("is_training"))


@pytest.mark.usefixtures("coalescing")
def test_calibration_handles_single_class_missing_labels_and_reversed_ranking(spark):
    scores = [
        ("ones", 0.5, 1),
        ("ones", 0.1, None),
        ("zeros", 0.5, 0),
        ("zeros", 1.0, None),
        ("unknown", 0.5, None),
    ]
    scores = create_small_dataframe(
        spark,
        [*scores, ("reversed", 0.0, 1), ("reversed", 1.0, 0)],
        "model string, score double, y int",
    )
    calibrated_df = calibrate(
        scores, isotonic_steps(labelled_scores(scores, "score", "y", ["model"]))
    )
    expected = {("ones", 1), ("zeros", 0), ("unknown", None), ("reversed", 0.5)}
    assert set(collect_sorted_rows(calibrated_df, "model", "probability")) == expected
