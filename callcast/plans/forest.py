"""Jobs that train, inspect and apply the random forest, using only features available at call time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from callcast.domain.features import CALL_TIME_PREDICTORS, KEY, LABEL
from callcast.domain.messages import get_latest_messages
from callcast.domain.scores import score_messages
from callcast.models import forest_selection, forest_training
from callcast.models.forest import DEFAULT_DEPTH, DEFAULT_TREES, Forest, ForestSettings
from callcast.operators.comparison import compare_models
from callcast.operators.sampling import DEFAULT_SEED
from callcast.plans.inputs import in_split, modelling_calls, split_calls
from callcast.sources.schemas import CALL_FEED
from callcast.sources.store import JobOutputs
from callcast.sources.tables import read_table

MODEL_TABLE = "forest_model"

# Vote thresholds, forest sizes and hyperparameter values compared by the jobs below.
VOTE_CUTOFF_PERCENTS = (30, 50, 70)
OUT_OF_BAG_SIZES = (10, 50, 100, 250, 500)
TUNED_PREDICTORS_PER_SPLIT = (2, 4)
TUNED_DEPTHS = (4, 8, 12)

# Partial dependence grid for the numeric predictors: binary flags, and durations in days.
_DAYS = (0, 1, 3, 7, 30, 90, 180)
DEPENDENCE_GRID = {
    "cancel_start": (0, 1),
    "status_request_start": (0, 1),
    "is_cancelled": (0, 1),
    "age_of_reservation": _DAYS,
    "distance_to_checkin": (-7, -1, *_DAYS),
}


def _fit_on_train_split(calls: DataFrame, settings: ForestSettings) -> Forest:
    return forest_training.fit_forest(
        calls.where(in_split("train")), LABEL, CALL_TIME_PREDICTORS, settings
    )


def load_model(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> Forest:
    """Load a saved forest from a job's output directory. Defaults to the latest version."""
    return Forest.from_frame(
        JobOutputs(spark, model_dir).table(MODEL_TABLE).read(version)
    )


def fit_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Train the forest on all usable calls and return its trees as one row per node.

    Writes ``forest_model``, which also stores the category levels.
    """
    calls = modelling_calls(spark, data_dir)
    settings = ForestSettings(trees, max_depth, seed)
    forest = forest_training.fit_forest(calls, LABEL, CALL_TIME_PREDICTORS, settings)
    return forest.nodes(
        JobOutputs(spark, out_dir).publish(MODEL_TABLE, forest.to_frame(spark))
    )


def score_with_saved_forest(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the latest message for each call in the feed using a saved forest's vote fraction.

    Overwrites ``forest_scores``. Calls that cannot be scored are retained, with the reason as their status.
    """
    messages = get_latest_messages(read_table(spark, data_dir, CALL_FEED))
    return JobOutputs(spark, out_dir).publish(
        "forest_scores", score_messages(messages, load_model(spark, model_dir))
    )


def vote_on_new_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Train the forest on the call history, save it, and score the feed with the saved model."""
    model_dir = JobOutputs(spark, out_dir).folder
    fit_forest(spark, data_dir, model_dir, seed, trees, max_depth)
    return score_with_saved_forest(
        spark, data_dir, model_dir=model_dir, out_dir=model_dir
    )


def predict_forest(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Fit a forest on the training set and return the vote count and majority class for every usable call."""
    calls = split_calls(spark, data_dir, seed)
    forest = _fit_on_train_split(calls, ForestSettings(trees, max_depth, seed))
    votes = calls.select(KEY, LABEL, "split", forest.votes().alias("votes"))
    return votes.withColumn("rf_predictions", forest.classify(col("votes")))


def forest_cutoff(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Count positive predictions per actual class on the test set, at vote thresholds of 30, 50 and 70 percent."""
    calls = split_calls(spark, data_dir, seed)
    forest = _fit_on_train_split(calls, ForestSettings(trees, max_depth, seed))
    votes = calls.where(in_split("test")).select(
        col(LABEL).alias("actual_results"), forest.votes().alias("votes")
    )
    votes_by_cutoff = votes.withColumn(
        "cutoff_percent", explode(lit(list(VOTE_CUTOFF_PERCENTS)))
    )
    predictions = votes_by_cutoff.withColumn(
        "rf_predictions", forest.classify(col("votes"), col("cutoff_percent"))
    )
    return compare_models(
        predictions, ["cutoff_percent", "actual_results"], ["rf_predictions"]
    )


def forest_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Compute the out-of-bag error as the number of trees increases. No holdout set is required."""
    calls = modelling_calls(spark, data_dir)
    settings = ForestSettings(max(OUT_OF_BAG_SIZES), max_depth, seed)
    return forest_selection.out_of_bag_errors(
        calls, LABEL, CALL_TIME_PREDICTORS, settings, OUT_OF_BAG_SIZES
    )


def forest_importance(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Compute each predictor's split-based importance and its permutation importance on the test set."""
    calls = split_calls(spark, data_dir, seed)
    forest = _fit_on_train_split(calls, ForestSettings(trees, max_depth, seed))
    return forest_selection.predictor_importance(
        forest, calls.where(in_split("test")), KEY, LABEL
    )


def forest_partial_dependence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Compute each predictor's partial dependence: the mean vote fraction with its value fixed for all calls.

    Writes the forest, trained on all usable calls, to ``forest_model``.
    """
    calls = modelling_calls(spark, data_dir)
    settings = ForestSettings(trees, max_depth, seed)
    forest = forest_training.fit_forest(calls, LABEL, CALL_TIME_PREDICTORS, settings)
    JobOutputs(spark, out_dir).write(MODEL_TABLE, forest.to_frame(spark))
    return forest_selection.partial_dependence(forest, calls, DEPENDENCE_GRID)


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = 100,
) -> DataFrame:
    """Grid search six hyperparameter combinations on the test set and evaluate the best on the validation set.

    Writes the best forest, with its settings, to ``forest_model``.
    """
    settings = ForestSettings(trees, seed=seed)
    calls = split_calls(spark, data_dir, seed)
    best_forest, tuning_results = forest_selection.tune_forest(
        calls,
        LABEL,
        CALL_TIME_PREDICTORS,
        settings,
        TUNED_PREDICTORS_PER_SPLIT,
        TUNED_DEPTHS,
    )
    JobOutputs(spark, out_dir).write(MODEL_TABLE, best_forest.to_frame(spark))
    return tuning_results
