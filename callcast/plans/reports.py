"""End-to-end jobs, from raw calls to model evaluation reports."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, when

from callcast.domain.features import (
    ALL_PREDICTORS,
    CALL_TIME_PREDICTORS,
    KEY,
    LABEL,
    LEAKY_FLAG,
    get_extra_predictors,
    build_feature_table,
    rejection_reasons,
    get_usable_calls,
)
from callcast.domain.scores import FOREST, LOGISTIC, MODEL, PROBABILITY_THRESHOLD
from callcast.functions.flags import class_indicator, threshold_classify
from callcast.models.forest import DEFAULT_DEPTH, DEFAULT_TREES, Forest, ForestSettings
from callcast.models.forest_training import fit_forest
from callcast.models.logistic import LogisticModel
from callcast.models.logistic_training import fit_logistic
from callcast.operators import roc
from callcast.operators.comparison import compare_models
from callcast.operators.joins import complete, lookup_join
from callcast.operators.records import require_unique_key
from callcast.operators.sampling import DEFAULT_SEED, three_way_split
from callcast.operators.thresholds import select_threshold
from callcast.plans.forest import MODEL_TABLE as FOREST_TABLE
from callcast.plans.inputs import in_split, split_calls
from callcast.plans.logistic import MODEL_TABLE as LOGISTIC_TABLE
from callcast.runtime import checkpoint, run_concurrently, repartition_if_small
from callcast.sources.schemas import HOTELS
from callcast.sources.store import JobOutputs
from callcast.sources.tables import read_calls, read_table


def _validate_and_split(usable_calls: DataFrame, seed: int) -> DataFrame:
    require_unique_key(usable_calls, KEY)
    return three_way_split(usable_calls, KEY, seed)


def _predictions(
    df: DataFrame, logistic: LogisticModel, forest: Forest, *passthrough_cols: str
) -> DataFrame:
    scored = df.select(
        KEY,
        *passthrough_cols,
        class_indicator(col(LABEL)).alias("actual_results"),
        logistic.probability().alias("probability"),
        forest.votes().alias("votes"),
    )
    return scored.withColumns(
        {
            "glm_predictions": threshold_classify(
                col("probability"), PROBABILITY_THRESHOLD
            ),
            "rf_predictions": forest.classify(col("votes")),
        }
    )


def _compare_predictions(predictions: DataFrame) -> DataFrame:
    return compare_models(
        predictions, ["actual_results"], ["glm_predictions", "rf_predictions"]
    ).sort("actual_results")


def _logistic_scores(df: DataFrame, label: str) -> DataFrame:
    return roc.labelled_scores(df, "probability", label, [lit(LOGISTIC).alias(MODEL)])


def model_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Train both models and count each model's positive test-set predictions by true class.

    Uses all eight predictors, including the label-derived flag that ``validation_report`` excludes.
    Writes ``features``, ``unusable_calls``, ``splits``, ``logistic_model``, ``forest_model``,
    ``predictions`` and ``roc_curve``. A rerun with the same output directory skips completed stages.
    """
    calls = read_calls(spark, data_dir)
    settings = ForestSettings(trees, max_depth, seed)
    outputs = JobOutputs(spark, out_dir)
    outputs.claim(calls, asdict(settings))

    validated = repartition_if_small(calls).withColumn(
        "problems", rejection_reasons(calls)
    )
    features = outputs.stage(
        "features", lambda: build_feature_table(validated, "problems")
    )
    is_usable = col("problems") == ""
    _, splits = run_concurrently(
        spark,
        lambda: outputs.stage("unusable_calls", lambda: features.where(~is_usable)),
        lambda: outputs.stage(
            "splits",
            lambda: _validate_and_split(
                features.where(is_usable).drop("problems"), seed
            ),
        ),
    )

    train = splits.where(in_split("train"))
    test = splits.where(in_split("test"))
    logistic_df, forest_df = run_concurrently(
        spark,
        lambda: outputs.stage(
            LOGISTIC_TABLE,
            lambda: fit_logistic(train, LABEL, ALL_PREDICTORS).to_frame(spark),
        ),
        lambda: outputs.stage(
            FOREST_TABLE,
            lambda: fit_forest(train, LABEL, ALL_PREDICTORS, settings).to_frame(spark),
        ),
    )

    predictions = outputs.stage(
        "predictions",
        lambda: _predictions(
            test, LogisticModel.from_frame(logistic_df), Forest.from_frame(forest_df)
        ),
    )
    outputs.stage(
        "roc_curve",
        lambda: roc.roc_curve(_logistic_scores(predictions, "actual_results")),
    )
    return _compare_predictions(predictions)


def train_on_all_columns(
    calls: DataFrame,
    outputs: JobOutputs,
    excluded_cols: Collection[str] = (LEAKY_FLAG,),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train both models on the standard predictors and all extra columns of ``calls``, except ``excluded_cols``.

    Post-call columns are never used. Returns each usable call that has no null extra columns, with those columns,
    ``split``, ``probability`` and ``votes``. Writes ``logistic_model``, ``forest_model`` and a test-set ``comparison``.
    """
    spark = calls.sparkSession
    extra_predictors = get_extra_predictors(calls, excluded_cols)
    extra_cols = [predictor.name for predictor in extra_predictors]
    predictors = [
        *(
            predictor
            for predictor in ALL_PREDICTORS
            if predictor.name not in excluded_cols
        ),
        *extra_predictors,
    ]
    splits = three_way_split(
        checkpoint(get_usable_calls(calls, *extra_cols).dropna()), KEY, settings.seed
    )
    train = splits.where(in_split("train"))
    logistic, forest = run_concurrently(
        spark,
        lambda: fit_logistic(train, LABEL, predictors),
        lambda: fit_forest(train, LABEL, predictors, settings),
    )
    outputs.write(LOGISTIC_TABLE, logistic.to_frame(spark))
    outputs.write(FOREST_TABLE, forest.to_frame(spark))
    predictions = outputs.publish(
        "predictions",
        _predictions(splits, logistic, forest, LABEL, *extra_cols, "split"),
    )
    outputs.write(
        "comparison", _compare_predictions(predictions.where(in_split("test")))
    )
    return predictions.select(KEY, LABEL, *extra_cols, "split", "probability", "votes")


def train_with_extra_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Train both models with the hotel's property type and the call hour as additional predictors.

    Any other extra column in the calls is also used as a predictor. See ``train_on_all_columns`` for the outputs.
    """
    property_types = read_table(spark, data_dir, HOTELS).select(
        "hotel_id", "property_type"
    )
    calls = lookup_join(
        repartition_if_small(read_calls(spark, data_dir, "hotel_id")),
        property_types,
        ["hotel_id"],
    )
    calls = calls.withColumn("call_hour", hour("call_start_time"))
    excluded_cols = ("reservation_id", "hotel_id", LEAKY_FLAG)
    return train_on_all_columns(
        calls,
        JobOutputs(spark, out_dir),
        excluded_cols,
        ForestSettings(trees, max_depth, seed),
    )


def logistic_roc_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the test-set ROC curve of the logistic model trained on all eight predictors.

    Writes ``probabilities``, the points at cutoffs 0, 0.1, ..., 1 to ``operating_points``, and the AUC
    and the curve's distance from the diagonal to ``against_chance``.
    """
    outputs = JobOutputs(spark, out_dir)
    calls = split_calls(spark, data_dir, seed)
    model = fit_logistic(calls.where(in_split("train")), LABEL, ALL_PREDICTORS)
    scored = calls.where(in_split("test")).select(
        KEY, LABEL, model.probability().alias("probability")
    )
    scores = _logistic_scores(outputs.publish("probabilities", scored), LABEL)
    sweep = roc.threshold_sweep(scores)
    run_concurrently(
        spark,
        lambda: outputs.write("operating_points", roc.roc_cutoff_grid(scores)),
        lambda: outputs.write(
            "against_chance", roc.roc_vs_chance_from_sweep(sweep, [MODEL])
        ),
    )
    return roc.roc_curve_from_sweep(sweep, [MODEL]).drop(MODEL)


def _evaluate_on_holdout_sets(
    scores: DataFrame, cutoffs: dict[str, float]
) -> DataFrame:
    """Return each model's confusion matrix at its cutoff, and its ROC AUC, on the test and validation sets."""
    cutoff = when(col(MODEL) == FOREST, cutoffs[FOREST]).otherwise(cutoffs[LOGISTIC])
    flagged = threshold_classify(col("cutoff"), cutoff, inclusive=True)
    pos, neg = col("pos"), col("neg")
    confusion_counts = {
        "tp": flagged * pos,
        "fp": flagged * neg,
        "tn": (1 - flagged) * neg,
        "fn": (1 - flagged) * pos,
    }
    results = roc.roc_area(
        scores, *(F.sum(count).alias(name) for name, count in confusion_counts.items())
    )
    expected_keys = (
        (model, split, cutoffs[model])
        for model, split in product(cutoffs, ("test", "validate"))
    )
    filled = complete(
        results,
        expected_keys,
        f"{MODEL} string, split string, cutoff double",
        ["n", *confusion_counts],
    )
    return filled.select(MODEL, "split", "n", "cutoff", *confusion_counts, "auc")


def validation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
    max_fpr_percent: int = 25,
) -> DataFrame:
    """Train both models on call-time predictors, tune cutoffs on the test set, and evaluate on the validation set.

    Each cutoff maximises recall of core calls subject to a false positive rate of at most ``max_fpr_percent``.
    Writes ``scores``, and ``logistic_model`` and ``forest_model`` with their cutoffs.
    """
    outputs = JobOutputs(spark, out_dir)
    calls = split_calls(spark, data_dir, seed)
    train = calls.where(in_split("train"))
    holdout = calls.where(in_split("test", "validate"))
    logistic, forest = run_concurrently(
        spark,
        lambda: fit_logistic(train, LABEL, CALL_TIME_PREDICTORS),
        lambda: fit_forest(
            train, LABEL, CALL_TIME_PREDICTORS, ForestSettings(trees, max_depth, seed)
        ),
    )
    probability_cols = logistic.probability().alias(
        LOGISTIC
    ), forest.probability().alias(FOREST)
    scored = outputs.publish(
        "scores", holdout.select(KEY, LABEL, "split", *probability_cols)
    )

    scores_by_model = scored.unpivot(
        [LABEL, "split"], [LOGISTIC, FOREST], MODEL, "score"
    )
    scores = roc.labelled_scores(scores_by_model, "score", LABEL, [MODEL, "split"])
    selected_cutoffs = select_threshold(
        scores.where(in_split("test")), [max_fpr_percent]
    ).select(MODEL, "cutoff")
    cutoffs = {LOGISTIC: math.inf, FOREST: math.inf} | dict(selected_cutoffs.collect())
    outputs.write(
        LOGISTIC_TABLE, replace(logistic, cutoff=cutoffs[LOGISTIC]).to_frame(spark)
    )
    outputs.write(FOREST_TABLE, replace(forest, cutoff=cutoffs[FOREST]).to_frame(spark))
    return _evaluate_on_holdout_sets(scores, cutoffs)
