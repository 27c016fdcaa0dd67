"""Jobs that compare the logged models with each other, across segments, and over time.

Each model is evaluated on the labelled calls for which its latest logged score is a valid probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callcast.domain.features import KEY, LABEL
from callcast.domain.scores import FOREST, LOGISTIC, MODEL, flag
from callcast.functions.times import week_start, weekday_label
from callcast.operators import comparison, performance, running_auc, uncertainty
from callcast.operators.roc import labelled_scores, roc_area
from callcast.operators.sampling import DEFAULT_SEED
from callcast.plans.inputs import logged_scores, scored_calls
from callcast.sources.schemas import HOTELS
from callcast.sources.tables import read_table

BREAKDOWNS = {
    "source_day": ("call_source", "call_start_day"),
    "source": ("call_source",),
    "day": ("call_start_day",),
    "total": (),
}


def _scores_by(calls: DataFrame, group_name: str, group: Column) -> DataFrame:
    """Return labelled scores grouped by model and ``group``, excluding calls where ``group`` is null."""
    return labelled_scores(
        calls.where(group.isNotNull()), "score", LABEL, [MODEL, group.alias(group_name)]
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's actual class with the scores and predictions of the logistic model and the random forest."""
    models = (LOGISTIC, FOREST)
    aligned = comparison.align_predictions(
        scored_calls(spark, data_dir), [KEY, LABEL], MODEL, "score", models
    )
    prediction_cols = {
        f"{model}_predictions": flag(col(f"{model}_score"), lit(model))
        for model in models
    }
    return aligned.withColumnRenamed(LABEL, "actual_results").withColumns(
        prediction_cols
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive predictions and disagreements per actual class, over the calls scored by both models."""
    paired = align_predictions(spark, data_dir).dropna()
    compared = paired.withColumn(
        "disagreements", (col("glm_predictions") != col("rf_predictions")).cast("int")
    )
    indicator_cols = ["glm_predictions", "rf_predictions", "disagreements"]
    return comparison.compare_models(compared, ["actual_results"], indicator_cols)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix by call source and weekday, with subtotals."""
    calls = scored_calls(spark, data_dir).withColumns(
        {
            "call_start_day": weekday_label(col("call_start_time")),
            "flagged": flag(col("score"), col(MODEL)),
        }
    )
    return comparison.segment_report(calls, [MODEL], BREAKDOWNS, "flagged", LABEL)


def auc_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC per hotel, regardless of the hotel's call volume."""
    aucs = roc_area(
        _scores_by(
            scored_calls(spark, data_dir, "hotel_id"), "hotel_id", col("hotel_id")
        )
    )
    hotels = read_table(spark, data_dir, HOTELS).select(
        "hotel_id", "hotel_name", "property_type"
    )
    return aucs.join(hotels, "hotel_id", "left").select(
        MODEL, *hotels.columns, "n", "positives", "auc"
    )


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly AUC and log loss, plus a rolling four-week AUC, to monitor degradation."""
    scores = _scores_by(
        scored_calls(spark, data_dir), "week_start", week_start(col("call_start_time"))
    )
    return performance.weekly_performance(scores, "week_start", 4).withColumnRenamed(
        "pooled_auc", "auc_4_weeks"
    )


def approx_running_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's cumulative AUC by day, with a maximum error of 0.002."""
    scores = _scores_by(
        scored_calls(spark, data_dir), "call_date", col("call_start_time").cast("date")
    )
    return running_auc.approx_running_auc(scores, "call_date", max_error=0.002)


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains: the share of core calls in its top 10% of scores, top 20%, and so on."""
    return performance.gains_by_decile(logged_scores(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's calibration by comparing the mean score with the observed core-topic rate in ten bins."""
    return performance.calibration_table(
        logged_scores(spark, data_dir)
    ).withColumnRenamed("rate", "core_rate")


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the models' AUCs on the same calls differ significantly (DeLong's test)."""
    return uncertainty.auc_difference_test(
        scored_calls(spark, data_dir), KEY, MODEL, "score", LABEL
    )


def bootstrap_auc_interval(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, resamples: int = 200
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's AUC."""
    return uncertainty.bootstrap_auc_interval(
        logged_scores(spark, data_dir), resamples, 0.95, seed
    )
