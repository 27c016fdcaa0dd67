"""Jobs that compute evaluation curves and select thresholds for the logged models.

Each model is evaluated on the labelled calls for which its latest logged score is a valid probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callcast.domain.features import KEY, LABEL
from callcast.domain.scores import MODEL, PROBABILITY_THRESHOLD, get_latest_scores
from callcast.functions.flags import is_binary
from callcast.operators import roc, thresholds
from callcast.operators.calibration import calibrate, isotonic_steps
from callcast.operators.ordering import descending_key
from callcast.operators.quantiles import approx_percentiles
from callcast.plans.inputs import logged_scores
from callcast.runtime import checkpoint
from callcast.sources.schemas import CALL_SCORES
from callcast.sources.store import JobOutputs
from callcast.sources.tables import read_calls, read_table

MAPPINGS_TABLE = "score_mappings"

FALSE_POSITIVE_PERCENTS = (1, 5, 10, 25)
FLAG_PERCENTS = (1, 5, 10, 25, 50)

# (false positive cost, false negative cost) for three scenarios.
ERROR_COSTS = ((1, 1), (1, 3), (3, 1))


def cutoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at every distinct score."""
    return roc.cutoff_counts(logged_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve."""
    return roc.roc_curve(logged_scores(spark, data_dir))


def roc_cutoff_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's operating points at thresholds 0, 0.1, ..., 1."""
    return roc.roc_cutoff_grid(logged_scores(spark, data_dir))


def roc_vs_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's ROC curve with the random baseline by AUC and maximum TPR - FPR (Youden's J)."""
    return roc.roc_vs_chance(logged_scores(spark, data_dir))


def thinned_roc_curve(
    spark: SparkSession, data_dir: str, max_points: int = 500
) -> DataFrame:
    """Downsample each ROC curve to a subset of its exact points for plotting."""
    return roc.downsample_roc_curve(logged_scores(spark, data_dir), max_points)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall for core calls at every threshold."""
    return roc.precision_recall_curve(logged_scores(spark, data_dir))


def roc_convex_hull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC convex hull: the thresholds that are optimal for some ratio of error costs."""
    return thresholds.roc_convex_hull(logged_scores(spark, data_dir))


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best threshold for a maximum false positive rate of 1, 5, 10 or 25 percent."""
    selected = thresholds.select_threshold(
        logged_scores(spark, data_dir), FALSE_POSITIVE_PERCENTS
    )
    return selected.dropna(subset=["tpr", "fpr"])


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's lowest-cost threshold in three cost scenarios, alongside the cost of flagging above 0.6."""
    return thresholds.cost_optimal_threshold(
        logged_scores(spark, data_dir), ERROR_COSTS, PROBABILITY_THRESHOLD
    )


def daily_capacity_flags(
    spark: SparkSession, data_dir: str, percent: int = 10
) -> DataFrame:
    """Select each model's top-scoring ``percent`` percent of calls per day, for a team with limited capacity."""
    calls = read_calls(spark, data_dir).where(col("call_start_time").isNotNull())
    dated_calls = calls.select(
        KEY, col("call_start_time").cast("date").alias("call_date"), LABEL
    )
    scores = get_latest_scores(read_table(spark, data_dir, CALL_SCORES)).join(
        dated_calls, KEY
    )
    top_calls = thresholds.take_top_percent(
        scores, [MODEL, "call_date"], [descending_key("score"), KEY], percent
    )
    rank_cols = col("rank").alias("day_rank"), col("size").alias("day_calls")
    return top_calls.select(MODEL, KEY, "call_date", *rank_cols, "score", LABEL)


def approx_capacity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the threshold at which each model flags a target percentage of calls. Labels are not required."""
    scores = get_latest_scores(
        read_table(spark, data_dir, CALL_SCORES)
    ).withColumnRenamed("score", "value")
    cutoffs = approx_percentiles(
        scores, [MODEL], [100 - percent for percent in FLAG_PERCENTS]
    )
    return cutoffs.select(
        MODEL,
        (100 - col("percentile")).alias("flag_percent"),
        "n",
        col("value").alias("cutoff"),
    )


def recalibrate_with_saved_mappings(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Convert the latest scores to probabilities using saved calibration mappings, without reading labels."""
    scores = checkpoint(
        get_latest_scores(read_table(spark, data_dir, CALL_SCORES)).select(
            MODEL, KEY, "score"
        )
    )
    return calibrate(scores, JobOutputs(spark, model_dir).table(MAPPINGS_TABLE).read())


def recalibrate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a calibration mapping for each logged model and convert the latest scores to comparable probabilities.

    Each model's mapping is the isotonic regression of the label on the score, over the calls with ``is_training``.
    Writes the mappings to ``score_mappings``.
    """
    outputs = JobOutputs(spark, out_dir)
    outputs.write(MAPPINGS_TABLE, isotonic_steps(logged_scores(spark, data_dir)))
    labels = read_calls(spark, data_dir).where(is_binary(col(LABEL))).select(KEY, LABEL)
    scores = recalibrate_with_saved_mappings(spark, data_dir, outputs.folder).join(
        labels, KEY, "left"
    )
    return scores.select(
        MODEL, KEY, "score", col(LABEL).isNotNull().alias("is_training"), "probability"
    )
