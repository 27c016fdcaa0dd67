"""Jobs that train, evaluate and apply the logistic regression model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    floor,
    format_string,
    lit,
    log1p,
    stddev,
    year,
    zeroifnull,
)

from callcast.domain.features import (
    ALL_PREDICTORS,
    CALL_TIME_PREDICTORS,
    KEY,
    LABEL,
    LEAKY_FLAG,
    get_usable_calls,
)
from callcast.domain.history import merge_calls
from callcast.domain.messages import get_latest_messages
from callcast.domain.scores import (
    PROBABILITY_THRESHOLD,
    explain_messages,
    score_messages,
)
from callcast.domain.tickets import known_core_tickets
from callcast.functions.flags import threshold_classify
from callcast.models import logistic_selection, logistic_training
from callcast.models.logistic import LogisticModel
from callcast.models.logistic_groups import fit_logistic_by_group
from callcast.models.logistic_training import FitSpec, logistic_trainer
from callcast.operators.encoding import Predictor, design_matrix, infer_predictors
from callcast.operators.joins import complete
from callcast.operators.roc import labelled_scores, roc_area
from callcast.operators.sampling import DEFAULT_SEED, assign_folds
from callcast.operators.uncertainty import auc_difference_test
from callcast.plans.inputs import in_split, modelling_calls, split_calls
from callcast.runtime import (
    checkpoint,
    run_concurrently,
    create_small_dataframe,
    repartition_if_small,
)
from callcast.sources.schemas import CALL_FEED, CALL_OUTCOMES, CALLS
from callcast.sources.store import JobOutputs
from callcast.sources.tables import read_calls, read_table

MODEL_TABLE = "logistic_model"

# Maps each predictor in the per-hotel models to the output column for its coefficient.
HOTEL_EFFECTS = {
    "cancel_start": "cancel_effect",
    "status_request_start": "status_effect",
    "distance_to_checkin": "distance_effect",
}

_CALL_TIME_FIT = FitSpec([predictor.name for predictor in CALL_TIME_PREDICTORS])


def _fit(calls: DataFrame) -> LogisticModel:
    return logistic_training.fit_logistic(calls, LABEL, CALL_TIME_PREDICTORS)


def load_model(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> LogisticModel:
    """Load a logistic model from a job's output directory, defaulting to the latest version."""
    return LogisticModel.from_frame(
        JobOutputs(spark, model_dir).table(MODEL_TABLE).read(version)
    )


def fit_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit on all usable calls with call-time predictors only and return the coefficients (per day for durations).

    Writes ``logistic_model``, which includes the category levels and the convergence status.
    """
    model = _fit(modelling_calls(spark, data_dir))
    JobOutputs(spark, out_dir).write(MODEL_TABLE, model.to_frame(spark))
    return model.coefficients(spark)


def score_logistic(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit on the training set, score every usable call, and flag probabilities above 0.6."""
    calls = split_calls(spark, data_dir, seed)
    model = _fit(calls.where(in_split("train")))
    scored = calls.select(KEY, LABEL, "split", model.probability().alias("probability"))
    return scored.withColumn(
        "glm_predictions", threshold_classify(col("probability"), PROBABILITY_THRESHOLD)
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the latest message for each call in the feed with a saved model, without retraining.

    Overwrites ``scores``. Calls that cannot be scored are included, with the reason as their status.
    """
    messages = get_latest_messages(read_table(spark, data_dir, CALL_FEED))
    return JobOutputs(spark, out_dir).publish(
        "scores", score_messages(messages, load_model(spark, model_dir))
    )


def score_new_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the model on the call history and save it, then score the calls in the feed with the saved model."""
    output_dir = JobOutputs(spark, out_dir).folder
    fit_logistic(spark, data_dir, output_dir)
    return score_with_saved_model(
        spark, data_dir, model_dir=output_dir, out_dir=output_dir
    )


def explain_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Explain each scored call in the feed using a model saved with its mean effects, without retraining."""
    return explain_messages(
        get_latest_messages(read_table(spark, data_dir, CALL_FEED)),
        load_model(spark, model_dir),
    )


def explain_new_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each predictor's contribution to each new call's score, relative to the average training call.

    ``base_log_odds`` and a call's contributions sum to its log-odds. Writes ``logistic_model`` with its mean effects.
    """
    outputs = JobOutputs(spark, out_dir)
    calls = modelling_calls(spark, data_dir)
    outputs.write(MODEL_TABLE, _fit(calls).with_mean_effects(calls).to_frame(spark))
    return explain_with_saved_model(spark, data_dir, outputs.folder)


def fit_hotel_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, penalty: float = 5.0
) -> DataFrame:
    """Estimate each hotel's effect on the odds of a core call in one joint fit, controlling for the other predictors.

    An L2 term, ``penalty`` times the squared hotel coefficients, is subtracted from the log-likelihood, shrinking
    hotels with few calls towards an odds ratio of 1. ``n`` counts the calls in which a term is nonzero. Writes
    ``logistic_model``, which includes the category levels, the hotels and the convergence status.
    """
    calls = modelling_calls(spark, data_dir, "hotel_id")
    hotel_predictor = Predictor("hotel_id", categorical=True, penalty=penalty)
    model = logistic_training.fit_logistic(
        calls, LABEL, [*CALL_TIME_PREDICTORS, hotel_predictor]
    )
    JobOutputs(spark, out_dir).write(MODEL_TABLE, model.to_frame(spark))
    term_counts = design_matrix(calls, KEY, model.predictors).groupBy("term").count()
    terms = model.coefficients(spark).join(term_counts, "term", "left")
    return terms.select(
        "term", zeroifnull("count").alias("n"), exp("estimate").alias("odds_ratio")
    )


def retrain_with_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain with the feed and its labels merged in, and compare the old and new coefficients.

    Saves the retrained model as a new version of ``logistic_model``. The previous version remains available.
    """
    calls = repartition_if_small(read_calls(spark, data_dir, *CALLS.optional))
    feed = read_table(spark, data_dir, CALL_FEED)
    outcomes = read_table(spark, data_dir, CALL_OUTCOMES)
    old_model, new_model = run_concurrently(
        spark,
        lambda: _fit(get_usable_calls(calls)),
        lambda: _fit(get_usable_calls(merge_calls(calls, feed, outcomes))),
    )

    model_table = JobOutputs(spark, out_dir).table(MODEL_TABLE)
    if not model_table.has():
        model_table.write(old_model.to_frame(spark))
    model_table.write(new_model.to_frame(spark))

    old_coefs, new_coefs = (
        {term.name: term.estimate for term in model.terms}
        for model in (old_model, new_model)
    )
    rows = (
        (name, old_coefs.get(name), new_coefs.get(name), old_model.n, new_model.n)
        for name in old_coefs | new_coefs
    )
    return create_small_dataframe(
        spark,
        rows,
        "term string, old_estimate double, new_estimate double, old_n bigint, new_n bigint",
    )


def logistic_term_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's deviance and AIC, and the loss of fit from dropping each predictor."""
    return logistic_selection.term_tests(
        modelling_calls(spark, data_dir), LABEL, CALL_TIME_PREDICTORS
    )


def stepwise_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection, adding the best predictor at each step until AIC stops decreasing."""
    return logistic_selection.forward_selection(
        modelling_calls(spark, data_dir), LABEL, CALL_TIME_PREDICTORS
    )


def logistic_by_hotel(
    spark: SparkSession, data_dir: str, min_calls: int = 100
) -> DataFrame:
    """Fit a reduced model for each hotel with enough calls, to compare the drivers of core calls across hotels."""
    calls = modelling_calls(spark, data_dir, "hotel_id")
    predictors = [
        predictor
        for predictor in CALL_TIME_PREDICTORS
        if predictor.name in HOTEL_EFFECTS
    ]
    return fit_logistic_by_group(
        calls, "hotel_id", LABEL, predictors, min_calls
    ).withColumnsRenamed(HOTEL_EFFECTS)


def cross_validate_logistic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation and return the out-of-fold probability for every usable call.

    Writes ``out_of_fold_scores``, each fold's ROC AUC to ``fold_auc``, and their summary statistics to
    ``fold_auc_summary``.
    """
    outputs = JobOutputs(spark, out_dir)
    calls = assign_folds(modelling_calls(spark, data_dir), KEY, folds, seed)
    scored = logistic_selection.out_of_fold_scores(
        calls, LABEL, CALL_TIME_PREDICTORS, folds
    )
    scored = outputs.publish(
        "out_of_fold_scores", scored.select(KEY, LABEL, "fold", "probability")
    )
    fold_auc = outputs.publish(
        "fold_auc", roc_area(labelled_scores(scored, "probability", LABEL, ["fold"]))
    )
    agg_fns = {"mean": avg, "stddev": stddev, "min": F.min, "max": F.max}
    outputs.write(
        "fold_auc_summary",
        fold_auc.agg(*(fn("auc").alias(f"{name}_auc") for name, fn in agg_fns.items())),
    )
    return scored


def monthly_backtest(
    spark: SparkSession, data_dir: str, min_train: int = 500
) -> DataFrame:
    """Run an expanding-window backtest, evaluating each month with a model trained on all previous months."""
    start_time = col("call_start_time")
    calls = modelling_calls(spark, data_dir, "call_start_time")
    calls = calls.withColumn("month", 100 * year(start_time) + F.month(start_time))
    results = logistic_selection.backtest(
        calls, LABEL, CALL_TIME_PREDICTORS, "month", min_train
    )
    month = format_string("%04d-%02d", floor(col("month") / 100), col("month") % 100)
    return results.select(
        month.alias("call_month"), "n_train", "n_test", "auc", "log_loss"
    )


def leakage_impact(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure how much target leakage from the label-derived flag inflates test-set performance.

    ``with_leak`` uses the flag, ``leak_zeroed`` is the same model with the flag set to zero to simulate
    production, where it is unavailable, and ``without_leak`` is trained without it.
    """
    calls = split_calls(spark, data_dir, seed)
    with logistic_trainer(
        calls.where(in_split("train")), LABEL, ALL_PREDICTORS
    ) as trainer:
        leaky, leak_free = trainer.fit([FitSpec(), _CALL_TIME_FIT])
    test = (
        calls.where(in_split("test"))
        .withColumn("with_leak", leaky.probability())
        .withColumn(LEAKY_FLAG, lit(0))
    )
    scored = test.withColumns(
        {"leak_zeroed": leaky.probability(), "without_leak": leak_free.probability()}
    )
    variants = ["with_leak", "leak_zeroed", "without_leak"]
    scores = labelled_scores(
        scored.unpivot(LABEL, variants, "variant", "score"), "score", LABEL, ["variant"]
    )
    flagged = threshold_classify(col("cutoff"), PROBABILITY_THRESHOLD)
    results = roc_area(
        scores,
        F.sum(flagged * col("pos")).alias("tp"),
        F.sum(flagged * col("neg")).alias("fp"),
    )
    count_cols = ["n", "positives", "tp", "fp"]
    return complete(results, zip(variants), "variant string", count_cols).select(
        "variant", *count_cols, "auc"
    )


def ticket_history_impact(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Test whether core tickets from earlier calls, which are available at call time, improve the model.

    Runs a paired test of the test-set ROC AUC without them (``call_time``) and with the reservation's ticket flag
    and the hotel's ticket count (``with_history``). A negative ``z`` favours ``with_history``.
    """
    history = known_core_tickets(
        read_calls(spark, data_dir, "reservation_id", "hotel_id")
    ).fillna(0)
    ticket_features = history.select(
        KEY, "core_ticket_open", log1p("hotel_core_tickets").alias("log_hotel_tickets")
    )
    calls = checkpoint(split_calls(spark, data_dir, seed).join(ticket_features, KEY))
    predictors = [*CALL_TIME_PREDICTORS, *infer_predictors(ticket_features, KEY)]
    with logistic_trainer(calls.where(in_split("train")), LABEL, predictors) as trainer:
        baseline_model, history_model = trainer.fit([_CALL_TIME_FIT, FitSpec()])
    scores = {
        "call_time": baseline_model.probability(),
        "with_history": history_model.probability(),
    }
    scored = (
        calls.where(in_split("test"))
        .withColumns(scores)
        .unpivot([KEY, LABEL], list(scores), "variant", "score")
    )
    return auc_difference_test(scored, KEY, "variant", "score", LABEL)
