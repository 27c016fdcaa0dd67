"""Score validation, classification thresholds and scoring of new calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from callcast.domain.features import KEY, LEAKY_FLAG, has_valid_flags, with_predictors
from callcast.functions.flags import all_of, threshold_classify
from callcast.models.forest import Forest
from callcast.models.logistic import LogisticModel
from callcast.operators.encoding import has_known_levels
from callcast.operators.records import latest_per_key

MODEL = "model_name"
LOGISTIC, FOREST = "glm", "rf"
SCORE_ORDER = ("scored_at", "score_id")

# A random forest flags a call by majority vote; other models require a probability above 0.6.
VOTE_THRESHOLD = 0.5
PROBABILITY_THRESHOLD = 0.6


def is_valid_score() -> Column:
    """Check whether ``score`` is in [0, 1]. Null, NaN and error codes are invalid."""
    return col("score").isNotNull() & col("score").between(0, 1)


def flag(score: Column, model_name: Column) -> Column:
    """Return 1 if the score exceeds the model's classification threshold, else 0."""
    return threshold_classify(
        score,
        when(model_name == FOREST, VOTE_THRESHOLD).otherwise(PROBABILITY_THRESHOLD),
    )


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest score per call and model if it is valid, with no fallback to an earlier score."""
    records = score_log.where(col(KEY).isNotNull()).select(
        KEY, MODEL, "score", *SCORE_ORDER
    )
    return (
        latest_per_key(records, [KEY, MODEL], SCORE_ORDER)
        .where(is_valid_score())
        .drop(*SCORE_ORDER)
    )


def _model_flag(model: LogisticModel | Forest, probability: Column) -> Column:
    if model.cutoff is not None:
        return threshold_classify(probability, model.cutoff, inclusive=True)
    return threshold_classify(
        probability,
        VOTE_THRESHOLD if isinstance(model, Forest) else PROBABILITY_THRESHOLD,
    )


def _with_status(messages: DataFrame, model: LogisticModel | Forest) -> DataFrame:
    names = [predictor.name for predictor in model.predictors]
    if LEAKY_FLAG in names:
        raise ValueError(
            f"this model needs {LEAKY_FLAG}, which cannot be known for a new call"
        )
    shrunk_cols = {
        predictor.name for predictor in model.predictors if predictor.is_shrunk_category
    }
    is_complete = has_valid_flags() & all_of(
        col(name).isNotNull() for name in names if name not in shrunk_cols
    )
    levels_known = has_known_levels(
        {
            name: levels
            for name, levels in model.levels.items()
            if name not in shrunk_cols
        }
    )
    status = (
        when(~is_complete, "incomplete")
        .when(~levels_known, "unseen_level")
        .otherwise("scored")
    )
    return with_predictors(messages).withColumn("status", status)


def score_messages(messages: DataFrame, model: LogisticModel | Forest) -> DataFrame:
    """Score parsed messages and classify them using the model's cutoff, or the default threshold if unset.

    Messages that cannot be scored have null ``probability`` and ``flagged``; ``status`` gives the reason.
    """
    return (
        _with_status(messages, model)
        .withColumn("probability", when(col("status") == "scored", model.probability()))
        .withColumn("flagged", _model_flag(model, col("probability")))
        .select(KEY, "message_id", "status", "probability", "flagged")
    )


def explain_messages(messages: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each predictor's log-odds contribution (effect minus mean effect) for every scorable message."""
    if model.mean_effects is None:
        raise ValueError("this model was saved without its mean effects")
    contributions = (
        (effect - model.mean_effects[name]).alias(name)
        for name, effect in model.effects().items()
    )
    scored = (
        _with_status(messages, model)
        .where(col("status") == "scored")
        .select(KEY, *contributions)
    )
    by_predictor = scored.unpivot(
        KEY,
        [predictor.name for predictor in model.predictors],
        "predictor",
        "contribution",
    )
    return by_predictor.withColumn(
        "base_log_odds", lit(sum(model.mean_effects.values()))
    )
