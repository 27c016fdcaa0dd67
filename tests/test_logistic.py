import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, isnan, lit

from callcast.domain.features import CALL_TIME_PREDICTORS
from callcast.domain.rules_sql import LATEST_MESSAGES, with_predictors
from callcast.models.logistic import LogisticModel
from callcast.models.logistic_groups import fit_logistic_by_group
from callcast.models.logistic_training import FitSpec, fit_logistic, logistic_trainer
from callcast.models.newton import NewtonSolver, RowBatch, likelihood_sums
from callcast.operators.encoding import Predictor, has_known_levels, infer_predictors
from callcast.plans import loading_sql, logistic
from callcast.plans.inputs import modelling_calls
from callcast.runtime import create_small_dataframe
from callcast.sources.store import JobOutputs
from tests.plain_models import (
    PREDICTOR_COLUMNS,
    ReferenceLogisticRegression,
    load_usable_calls,
)
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    collect_sorted_rows,
    run_sql,
    stop_before_writing,
    write_tables,
)

# The positive rate is 1/4 at x = 0 and 3/4 at x = 1.
BINARY_PREDICTOR_ROWS = [(0, 1), (0, 0), (0, 0), (0, 0), (1, 1), (1, 1), (1, 1), (1, 0)]


@pytest.fixture(scope="module")
def calls(awkward_data):
    return load_usable_calls(awkward_data)


@pytest.fixture
def quarters(spark):
    return create_small_dataframe(spark, BINARY_PREDICTOR_ROWS, "x int, y int")


def estimates(model):
    return {term.name: term.estimate for term in model.terms}


def test_fit_matches_closed_form_solution(spark, quarters):
    model = fit_logistic(quarters, "y", [Predictor("x")])
    assert model.converged and estimates(model) == pytest.approx(
        {"intercept": -math.log(3), "x": 2 * math.log(3)}
    )
    assert (model.deviance, model.aic) == pytest.approx((8.997362, 12.997362))
    scored = (
        create_small_dataframe(spark, [(0,), (1,), (None,)], "x int")
        .select(model.probability())
        .collect()
    )
    assert [row[0] for row in scored] == pytest.approx([0.25, 0.75, None])


def test_fit_drops_null_rows_and_rejects_non_binary_labels(spark):
    df = create_small_dataframe(
        spark, [*BINARY_PREDICTOR_ROWS, (None, 1), (1, None)], "x int, y int"
    ).withColumn("x", col("x") == 1)
    model = fit_logistic(df, "y", infer_predictors(df, "y"))
    assert (model.n, model.deviance, model.levels) == (
        8,
        pytest.approx(8.997362),
        {"x": [False, True]},
    )
    assert df.where("x").select(model.probability()).first()[0] == pytest.approx(0.75)
    with pytest.raises(Exception, match="y must be 0 or 1"):
        fit_logistic(df.fillna(2), "y", infer_predictors(df, "y"))


def test_constant_and_collinear_terms_have_no_estimate(quarters):
    df = quarters.withColumns(
        {"fixed": lit(123_456), "zero": lit(0), "mirror": 1 - col("x")}
    )
    model = fit_logistic(
        df, "y", [Predictor(name, unit=7) for name in ("fixed", "zero", "x", "mirror")]
    )
    assert [
        name for name, estimate in estimates(model).items() if estimate is None
    ] == ["fixed", "zero", "mirror"]
    assert model.converged and model.deviance == pytest.approx(8.997362)


def test_separation_is_reported_without_affecting_other_estimates(spark):
    df = create_small_dataframe(
        spark,
        [(*row, 0) for row in BINARY_PREDICTOR_ROWS] + [(0, 1, 1)] * 5,
        "x int, y int, leak int",
    )
    model = fit_logistic(df, "y", [Predictor("x"), Predictor("leak")])
    assert model.separated == ("leak",) and not model.converged and model.steps < 10
    assert estimates(model)["x"] == pytest.approx(2 * math.log(3))
    assert df.where("leak = 1").select(model.probability()).first()[0] > 0.999_999


def test_newton_solver_halves_step_on_overshoot():
    x = np.array([[1.0] * 8, [row[0] for row in BINARY_PREDICTOR_ROWS]])
    y = np.array([row[1] for row in BINARY_PREDICTOR_ROWS])
    compute_sums = partial(
        likelihood_sums,
        RowBatch(x, np.zeros((0, 8), int), y),
        np.arange(2),
        first_wide=2,
    )
    solver = NewtonSolver(compute_sums(np.zeros(2)), [0, 1], penalties=np.zeros(2))
    solver.coefficients *= 40
    while not solver.done:
        solver.advance(compute_sums(solver.coefficients))
    assert (
        solver.settled
        and np.abs(compute_sums(solver.coefficients).gradient).max() < 1e-8
    )


def test_nan_is_treated_as_missing_in_training_and_scoring(spark):
    df = create_small_dataframe(
        spark, [*BINARY_PREDICTOR_ROWS, (math.nan, 1)], "x double, y int"
    )
    model = fit_logistic(df, "y", [Predictor("x")])
    assert (model.n, model.deviance) == (8, pytest.approx(8.997362))
    assert df.where(isnan("x")).select(model.probability()).first()[0] is None


def test_high_cardinality_estimates_match_reference_fit(spark):
    rng = np.random.default_rng(0)
    kind = np.arange(100_000) % 5_000
    x = rng.normal(size=len(kind))
    side = rng.integers(2, size=len(kind))
    y = (rng.logistic(size=len(kind)) < x + side - kind % 3 / 2).astype(int)
    y[:10_000] = np.arange(10_000) // 5_000
    df = spark.createDataFrame(pa.table({"kind": kind, "x": x, "side": side, "y": y}))
    model = fit_logistic(
        df,
        "y",
        [Predictor("kind", categorical=True), Predictor("x"), Predictor("side", True)],
    )

    # Fit the reference model by coordinate descent, with one intercept per level.
    intercepts = np.zeros(5_000)
    slopes = np.zeros(2)
    features = np.stack([x, side])
    for step in range(300):
        p = 1 / (1 + np.exp(-intercepts[kind] - slopes @ features))
        if step % 3 == 2:
            intercepts += np.bincount(kind, y - p) / np.bincount(kind, p * (1 - p))
        else:
            slopes[step % 3] += (
                features[step % 3] @ (y - p) / (features[step % 3] ** 2 @ (p * (1 - p)))
            )
    assert model.converged and [term.name for term in model.terms[4_999:]] == [
        "kind=4999",
        "x",
        "side=1",
    ]
    assert np.allclose(
        list(estimates(model).values()),
        [intercepts[0], *(intercepts[1:] - intercepts[0]), *slopes],
        atol=1e-7,
    )


def test_hotel_effects_maximise_the_penalised_likelihood(spark, small_data, tmp_path):
    fewer_hotels_sql = (
        "SELECT * REPLACE (nullif(hotel_id % 200, 7) AS hotel_id) FROM calls"
    )
    data_dir = write_tables(tmp_path, calls=run_sql(fewer_hotels_sql, small_data))
    calls = load_usable_calls(data_dir)
    effects = logistic.fit_hotel_effects(
        spark, data_dir, str(tmp_path / "out")
    ).toPandas()
    hotel_dummies = pd.get_dummies(calls.hotel_id.astype("Int64"), "hotel_id", "=")
    design_matrix = ReferenceLogisticRegression(calls).matrix(calls).join(hotel_dummies)
    assert sorted(effects.term) == sorted(design_matrix)
    x = design_matrix[effects.term].to_numpy(float)
    beta = np.log(effects.odds_ratio.to_numpy())
    gradient = x.T @ (
        calls.core_topic.to_numpy() - 1 / (1 + np.exp(-x @ beta))
    ) - 10 * beta * effects.term.isin(hotel_dummies)
    assert (
        np.abs(gradient).max() < 1e-7
        and effects.n.tolist() == np.count_nonzero(x, axis=0).tolist()
    )
    saved_model = logistic.load_model(spark, str(tmp_path / "out"))
    assert saved_model.converged and len(saved_model.levels["hotel_id"]) == len(
        hotel_dummies.columns
    )


def test_contributions_equal_effects_minus_training_means(
    spark, awkward_data, calls, tmp_path
):
    actual = logistic.explain_new_calls(spark, awkward_data, str(tmp_path)).toPandas()
    messages = run_sql(
        f"SELECT * FROM {with_predictors(LATEST_MESSAGES)}", awkward_data
    ).to_pandas()
    scores = (
        logistic.score_with_saved_model(spark, awkward_data, str(tmp_path))
        .dropna()
        .toPandas()
    )
    scored = messages.merge(scores).sort_values("call_id")
    reference = ReferenceLogisticRegression(calls)
    centred_effects = (
        reference.matrix(scored).astype(float) - reference.matrix(calls).mean()
    ) * pd.Series(reference.estimates)
    contributions = actual.pivot(
        index="call_id", columns="predictor", values="contribution"
    )
    assert contributions.index.tolist() == scored.call_id.tolist() and len(
        actual
    ) == 7 * len(scored)
    for name in PREDICTOR_COLUMNS:
        assert np.allclose(
            contributions[name],
            centred_effects.filter(regex=f"^{name}(=|$)").sum(axis=1),
            atol=1e-7,
        )
    [base_log_odds] = actual.base_log_odds.unique()
    assert np.allclose(
        1 / (1 + np.exp(-base_log_odds - contributions.sum(axis=1))), scored.probability
    )


def test_model_round_trips_and_handles_null_and_unseen_levels(spark, quarters):
    model = fit_logistic(quarters, "y", [Predictor("x", categorical=True)])
    assert LogisticModel.from_frame(model.to_frame(spark)) == model
    df = create_small_dataframe(spark, [(1,), (7,), (None,)], "x int")
    scored_df = df.select(model.probability(), has_known_levels(model.levels))
    assert scored_df.collect() == [
        (pytest.approx(0.75), True),
        (pytest.approx(0.25), False),
        (None, None),
    ]


def test_fit_succeeds_after_cache_is_cleared(spark, awkward_data, calls):
    with logistic_trainer(
        modelling_calls(spark, awkward_data), "core_topic", CALL_TIME_PREDICTORS
    ) as trainer:
        spark.catalog.clearCache()
        [model] = trainer.fit([FitSpec()])
    assert estimates(model) == pytest.approx(
        ReferenceLogisticRegression(calls).estimates
    )


def test_fit_matches_mllib(spark, small_data):
    df = modelling_calls(spark, small_data)
    numeric_columns = [
        predictor.name
        for predictor in CALL_TIME_PREDICTORS
        if not predictor.categorical
    ]
    assembled_df = VectorAssembler(
        inputCols=numeric_columns, outputCol="features"
    ).transform(df)
    mllib_model = GeneralizedLinearRegression(
        family="binomial", labelCol="core_topic", tol=1e-10
    ).fit(assembled_df)
    model = fit_logistic(
        df, "core_topic", [Predictor(name) for name in numeric_columns]
    )
    assert list(estimates(model).values()) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-7, abs=0
    )


def test_coefficients_and_standard_errors_match_reference(
    spark, awkward_data, calls, tmp_path
):
    actual = logistic.fit_logistic(spark, awkward_data, str(tmp_path)).collect()
    reference = ReferenceLogisticRegression(calls)
    assert {row.term: row.estimate for row in actual} == pytest.approx(
        reference.estimates, rel=1e-8
    )
    assert {row.term: row.std_error for row in actual} == pytest.approx(
        reference.errors, rel=1e-7
    )
    assert {row.n for row in actual} == {len(calls)}
    saved_model = logistic.load_model(spark, str(tmp_path))
    assert saved_model.converged and saved_model.levels["call_source"] == sorted(
        set(calls.call_source)
    )


def test_scoring_model_is_fitted_on_train_split_only(spark, awkward_data, calls):
    scored = calls.merge(logistic.score_logistic(spark, awkward_data).toPandas())
    train = scored[scored.split == "train"]
    assert (len(scored), len(train)) == (len(calls), round(0.6 * len(calls)))
    assert np.allclose(
        scored.probability,
        ReferenceLogisticRegression(train).probability(scored),
        atol=1e-8,
        rtol=0,
    )
    assert (scored.glm_predictions == (scored.probability > 0.6)).all()


def test_drop_term_statistics_match_reference(spark, awkward_data, calls):
    actual = {
        row.dropped: row
        for row in logistic.logistic_term_tests(spark, awkward_data).collect()
    }
    assert set(actual) == {"none", "all", *PREDICTOR_COLUMNS}
    for dropped, row in actual.items():
        reference = ReferenceLogisticRegression(
            calls, [name for name in PREDICTOR_COLUMNS if dropped not in (name, "all")]
        )
        deviance_increase = reference.deviance - actual["none"].deviance
        expected = (
            len(calls),
            len(reference.estimates),
            reference.deviance,
            reference.aic,
            deviance_increase,
        )
        assert row[1:] == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("tables", ["awkward_data", "small_data"])
def test_stepwise_selection_matches_forward_selection_by_aic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    calls, selected = load_usable_calls(data_dir), []
    aic_path = [ReferenceLogisticRegression(calls, []).aic]
    while candidate_aics := {
        name: ReferenceLogisticRegression(calls, [*selected, name]).aic
        for name in PREDICTOR_COLUMNS
        if name not in selected
    }:
        if min(candidate_aics.values()) >= aic_path[-1]:
            break
        selected.append(min(candidate_aics, key=candidate_aics.get))
        aic_path.append(candidate_aics[selected[-1]])
    steps, added, _, _, aic = zip(
        *collect_sorted_rows(logistic.stepwise_logistic(spark, data_dir)), strict=True
    )
    assert (steps, added) == (
        tuple(range(len(aic_path))),
        (None, *selected),
    ) and aic == pytest.approx(aic_path, rel=1e-9)


def test_cross_validation_returns_out_of_fold_predictions(
    spark, awkward_data, calls, tmp_path
):
    scored = calls.merge(
        logistic.cross_validate_logistic(spark, awkward_data, str(tmp_path)).toPandas()
    )
    assert len(scored) == len(calls) and np.ptp(scored.fold.value_counts()) <= 1
    fold_aucs = []
    for fold in range(1, 6):
        holdout = scored[scored.fold == fold]
        assert np.allclose(
            holdout.probability,
            ReferenceLogisticRegression(scored[scored.fold != fold]).probability(
                holdout
            ),
            atol=1e-7,
        )
        fold_aucs.append(brute_force_auc(holdout.probability, holdout.core_topic))
    summary = JobOutputs(spark, tmp_path).table("fold_auc_summary").read().first()
    assert tuple(summary) == pytest.approx(
        (np.mean(fold_aucs), np.std(fold_aucs, ddof=1), min(fold_aucs), max(fold_aucs))
    )


def test_backtest_trains_on_prior_months_and_excludes_unseen_levels(
    spark, small_data, tmp_path
):
    call_source_expr = "if(call_source = 'web' AND call_start_time >= '2018-12-01', 'A new one', call_source) AS call_source"
    data_dir = write_tables(
        tmp_path,
        calls=run_sql(f"SELECT * REPLACE ({call_source_expr}) FROM calls", small_data),
    )
    calls, expected = load_usable_calls(data_dir), []
    months = calls.call_start_time.dt.strftime("%Y-%m")
    for month in sorted(set(months)):
        if len(train := calls[months < month]) >= 500:
            test = calls[(months == month) & calls.call_source.isin(train.call_source)]
            p = ReferenceLogisticRegression(train).probability(test)
            log_loss = -np.log(np.where(test.core_topic == 1, p, 1 - p)).mean()
            expected.append(
                pytest.approx(
                    (
                        month,
                        len(train),
                        len(test),
                        brute_force_auc(p, test.core_topic),
                        log_loss,
                    )
                )
            )
    assert (
        len(expected) > 5
        and collect_sorted_rows(logistic.monthly_backtest(spark, data_dir)) == expected
    )


def test_fits_one_model_per_hotel_with_enough_rows(spark, medium_data):
    calls_by_hotel = dict(list(load_usable_calls(medium_data).groupby("hotel_id")))
    actual = logistic.logistic_by_hotel(spark, medium_data).collect()
    assert (
        len(actual) == len(calls_by_hotel)
        and sum(row.intercept is not None for row in actual) > 3
    )
    for hotel_id, n, positives, *coefficients in actual:
        hotel_calls = calls_by_hotel[hotel_id]
        expected = (
            ReferenceLogisticRegression(
                hotel_calls, logistic.HOTEL_EFFECTS
            ).estimates.values()
            if len(hotel_calls) >= 100
            else [None] * 4
        )
        assert (n, positives, *coefficients) == pytest.approx(
            (len(hotel_calls), hotel_calls.core_topic.sum(), *expected)
        )


def test_grouped_fit_is_independent_of_task_size_and_handles_degenerate_groups(spark):
    rows = [("plain", *row) for row in BINARY_PREDICTOR_ROWS] + [
        ("twice", *row) for row in BINARY_PREDICTOR_ROWS * 2
    ]
    rows += [("tiny", 0, 1), (None, 0, 1)]
    rows += [("constant", 3, y) for _, y in BINARY_PREDICTOR_ROWS] + [
        ("one class", x, 1) for x in range(8)
    ]
    rows += [("separable", x, int(x > 3)) for x in range(8)]
    df = create_small_dataframe(spark, rows, "name string, x int, y int")
    results = [
        fit_logistic_by_group(df, "name", "y", [Predictor("x")], 2, rows_per_task)
        for rows_per_task in (99, 9, 0)
    ]
    for result_df in results:
        actual = {row.name: (row.intercept, row.x) for row in result_df.collect()}
        assert actual["twice"] == pytest.approx(actual["plain"])
        assert actual["plain"] == pytest.approx((-math.log(3), 2 * math.log(3)))
        assert (actual["constant"], actual["tiny"]) == (
            pytest.approx((0, None)),
            (None, None),
        )
        assert (
            len(actual) == 6
            and actual["one class"][0] > 10
            and actual["separable"][1] > 10
        )


def test_new_calls_are_scored_or_retained_with_skip_reason(
    spark, awkward_data, calls, tmp_path
):
    first_run_df = logistic.score_new_calls(spark, awkward_data, str(tmp_path))
    messages = run_sql(
        f"SELECT * FROM {with_predictors(LATEST_MESSAGES)}", awkward_data
    ).to_pandas()
    actual = messages.merge(first_run_df.toPandas(), on=["call_id", "message_id"])
    has_valid_flags = (
        actual[["cancel_start", "status_request_start"]].isin([0, 1]).all(axis=1)
    )
    is_complete = actual[PREDICTOR_COLUMNS].notna().all(axis=1) & has_valid_flags
    is_known_source = actual.call_source.isin(calls.call_source)
    expected_status = np.select(
        [~is_complete, ~is_known_source], ["incomplete", "unseen_level"], "scored"
    )
    assert (
        len(actual) == len(messages)
        and (actual.status == expected_status).all()
        and len(set(expected_status)) == 3
    )

    scored = actual[actual.status == "scored"]
    assert np.allclose(
        scored.probability,
        ReferenceLogisticRegression(calls).probability(scored),
        atol=1e-8,
    )
    assert (scored.flagged == (scored.probability > 0.6)).all()
    assert (
        actual[actual.status != "scored"][["probability", "flagged"]]
        .isna()
        .all(axis=None)
    )

    rescored_df = logistic.score_with_saved_model(
        spark, awkward_data, str(tmp_path), str(tmp_path)
    )
    assert_same_rows(rescored_df, first_run_df)
    assert len(JobOutputs(spark, tmp_path).table(logistic.MODEL_TABLE).versions()) == 1


def test_retraining_adds_version_and_keeps_previous_model_if_interrupted(
    spark, awkward_data, calls, tmp_path
):
    out_dir = str(tmp_path / "out")
    old_estimates = ReferenceLogisticRegression(calls).estimates
    with stop_before_writing(logistic.MODEL_TABLE, skip=1):
        logistic.retrain_with_outcomes(spark, awkward_data, out_dir)
    assert estimates(logistic.load_model(spark, out_dir)) == pytest.approx(
        old_estimates
    )

    actual = logistic.retrain_with_outcomes(spark, awkward_data, out_dir).collect()
    upserted_calls = load_usable_calls(
        write_tables(tmp_path, calls=run_sql(loading_sql.UPSERT_CALLS, awkward_data))
    )
    new_estimates = ReferenceLogisticRegression(upserted_calls).estimates
    assert {row.term: row.old_estimate for row in actual} == pytest.approx(
        old_estimates | {"call_source=chat": None}
    )
    assert {row.term: row.new_estimate for row in actual} == pytest.approx(
        new_estimates
    )
    assert {(row.old_n, row.new_n) for row in actual} == {
        (len(calls), len(upserted_calls))
    }
    assert estimates(logistic.load_model(spark, out_dir)) == pytest.approx(
        new_estimates
    )
    assert estimates(logistic.load_model(spark, out_dir, version=1)) == pytest.approx(
        old_estimates
    )


def test_target_leakage_inflates_auc_with_no_gain_at_inference(spark, medium_data):
    metrics = {
        row.variant: row
        for row in logistic.leakage_impact(spark, medium_data).collect()
    }
    with_leak = metrics["with_leak"]
    leak_zeroed = metrics["leak_zeroed"]
    without_leak = metrics["without_leak"]
    assert len({(row.n, row.positives) for row in metrics.values()}) == 1
    assert (
        0.73 < with_leak.auc < 0.81
        and 0.63 < leak_zeroed.auc < 0.72
        and 0.63 < without_leak.auc < 0.72
    )
    assert leak_zeroed.fp == with_leak.fp and leak_zeroed.tp < with_leak.tp


def test_ticket_history_improves_auc_when_topics_repeat_per_reservation(
    spark, small_data, tmp_path
):
    # Each reservation has 20 calls with the same topic, each with a ticket created at call start.
    repeated_topics_sql = """
        SELECT * REPLACE (call_id % 75 AS reservation_id, (call_id % 75 % 2)::INT AS core_topic,
                          call_start_time AS ticket_created)
        FROM calls
    """
    data_dir = write_tables(tmp_path, calls=run_sql(repeated_topics_sql, small_data))
    [comparison] = logistic.ticket_history_impact(spark, data_dir).collect()
    test = logistic.score_logistic(spark, data_dir).where("split = 'test'").toPandas()
    assert (comparison.model_a, comparison.model_b, comparison.n) == (
        "call_time",
        "with_history",
        len(test),
    )
    assert comparison.auc_a == pytest.approx(
        brute_force_auc(test.probability, test.core_topic)
    )
    assert comparison.auc_b > 0.9 and comparison.z < -5
