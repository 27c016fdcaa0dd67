"""Fitted logistic regression model, with serialization and scoring through native column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    exp,
    get,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from callcast.functions.flags import nan_as_null
from callcast.functions.literals import array_literal
from callcast.operators.encoding import (
    INTERCEPT,
    Levels,
    Predictor,
    level_code,
    term_name,
)
from callcast.runtime import create_small_dataframe


@dataclass(frozen=True)
class Term:
    """One coefficient, in log-odds. The estimate is ``None`` if the term is collinear with the other terms."""

    predictor: str
    level: object
    estimate: float | None
    std_error: float | None

    @property
    def name(self) -> str:
        return term_name(self.predictor, self.level)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression with an intercept, unpenalised unless a predictor specifies a penalty.

    ``levels`` lists each categorical predictor's training levels, baseline first. ``separated`` names the terms
    seen in one class only; they have no finite estimate, so such a fit does not count as ``converged``.
    ``cutoff`` is the optional classification threshold. ``mean_effects`` holds the mean log-odds
    contributions over the training rows, if computed.
    """

    predictors: tuple[Predictor, ...]
    levels: dict[str, list]
    terms: tuple[Term, ...]
    n: int
    parameters: int
    deviance: float
    steps: int
    converged: bool
    separated: tuple[str, ...]
    cutoff: float | None = None
    mean_effects: dict[str, float] | None = None

    @property
    def aic(self) -> float:
        return self.deviance + 2 * self.parameters

    def weights(
        self, levels: Levels, unseen_as_baseline: bool = True
    ) -> list[list[float | None]]:
        """Return coefficients per predictor, intercept first. Categorical ones are indexed by code in ``levels``."""
        estimates = {
            (name, train_levels[0]): 0.0
            for name, train_levels in self.levels.items()
            if train_levels
        }
        estimates |= {
            (term.predictor, term.level): term.estimate or 0.0 for term in self.terms
        }
        default = 0.0 if unseen_as_baseline else None
        names = [INTERCEPT, *(predictor.name for predictor in self.predictors)]
        return [
            [
                estimates.get((name, level), default)
                for level in (None, *levels.get(name, ()))
            ]
            for name in names
        ]

    def effects(self) -> dict[str, Column]:
        """Return the log-odds contribution of the intercept and each predictor. Unseen levels contribute zero."""
        return _predictor_effects(
            self.predictors,
            self.levels,
            array_literal(self.weights(self.levels), "array<double>"),
        )

    def with_mean_effects(self, df: DataFrame) -> LogisticModel:
        means_df = df.agg(
            *(
                zeroifnull(avg(effect)).alias(name)
                for name, effect in self.effects().items()
            )
        )
        return replace(self, mean_effects=means_df.first().asDict())

    def probability(self) -> Column:
        """Return the probability of class 1, or null if a predictor is null or NaN. Unseen levels use the baseline."""
        return to_probability(reduce(add, self.effects().values()))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table, with one row per term."""
        rows = (
            (term.name, term.estimate, term.std_error, self.n) for term in self.terms
        )
        return create_small_dataframe(
            spark, rows, "term string, estimate double, std_error double, n bigint"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single row containing a fit summary and the full ``definition`` as JSON."""
        summary = (
            self.n,
            self.deviance,
            self.aic,
            self.steps,
            self.converged,
            self.cutoff,
        )
        schema = "n bigint, deviance double, aic double, steps int, converged boolean, cutoff double, definition string"
        return create_small_dataframe(
            spark, [(*summary, json.dumps(asdict(self)))], schema
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> LogisticModel:
        fields = json.loads(model_df.first().definition)
        fields["predictors"] = tuple(
            Predictor.from_dict(predictor) for predictor in fields["predictors"]
        )
        fields["terms"] = tuple(Term(**term) for term in fields["terms"])
        fields["separated"] = tuple(fields["separated"])
        return cls(**fields)


def to_probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def negative_log_probability(log_odds: Column) -> Column:
    """Return the negative log-probability. Numerically stable even where the probability rounds to 0 or 1."""
    return log1p(exp(-F.abs(log_odds))) + greatest(-log_odds, lit(0.0))


def _predictor_effects(
    predictors: Sequence[Predictor], levels: Levels, weights: Column
) -> dict[str, Column]:
    effects = {INTERCEPT: weights[0][0]}
    for idx, predictor in enumerate(predictors, 1):
        if predictor.categorical:
            effect = get(
                weights[idx], level_code(predictor.name, levels[predictor.name])
            )
        else:
            effect = weights[idx][0] / predictor.unit * nan_as_null(col(predictor.name))
        effects[predictor.name] = (
            zeroifnull(effect) if predictor.is_shrunk_category else effect
        )
    return effects


def score_by_part(
    df: DataFrame,
    part: str,
    models: Mapping[int, LogisticModel],
    unseen_as_baseline: bool = True,
) -> DataFrame:
    """Add ``log_odds`` using the model for each row's integer ``part``. Rows without a model are dropped.

    The models must share their predictors, and are broadcast as one row each. If ``unseen_as_baseline`` is false,
    a level absent from the model's training data gives null.
    """
    first_model = next(iter(models.values()))
    levels = {
        name: sorted({v for model in models.values() for v in model.levels[name]})
        for name in first_model.levels
    }
    weights = (
        (part_id, model.weights(levels, unseen_as_baseline))
        for part_id, model in models.items()
    )
    weights_df = create_small_dataframe(
        df.sparkSession, weights, f"`{part}` int, _weights array<array<double>>"
    )
    log_odds = reduce(
        add,
        _predictor_effects(first_model.predictors, levels, col("_weights")).values(),
    )
    return df.join(broadcast(weights_df), part).select(
        *df.columns, log_odds.alias("log_odds")
    )
