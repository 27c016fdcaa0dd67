"""Feature selection and out-of-sample evaluation for logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from callcast.models.logistic import (
    LogisticModel,
    score_by_part,
    negative_log_probability,
    to_probability,
)
from callcast.models.logistic_training import FitSpec, LogisticTrainer, logistic_trainer
from callcast.operators.encoding import Predictor
from callcast.operators.joins import complete
from callcast.operators.roc import labelled_scores, roc_area
from callcast.runtime import create_small_dataframe

_LOOKAHEAD_STEPS = 3


def term_tests(df: DataFrame, label: str, predictors: Sequence[Predictor]) -> DataFrame:
    """Compare the full model (``dropped`` is "none") with each drop-one model and the intercept-only model."""
    names = {predictor.name for predictor in predictors}
    subsets = {
        "none": names,
        **{p.name: names - {p.name} for p in predictors},
        "all": set(),
    }
    with logistic_trainer(df, label, predictors) as trainer:
        models = trainer.fit([FitSpec(subset) for subset in subsets.values()])
    results = (
        (
            dropped,
            model.n,
            model.parameters,
            model.deviance,
            model.aic,
            max(model.deviance - models[0].deviance, 0.0),
        )
        for dropped, model in zip(subsets, models, strict=True)
    )
    schema = "dropped string, n bigint, parameters int, deviance double, aic double, deviance_increase double"
    return create_small_dataframe(df.sparkSession, results, schema)


def _forward_steps(trainer: LogisticTrainer) -> list[tuple[str | None, LogisticModel]]:
    model_cache: dict[frozenset, LogisticModel] = {}

    def fit(subsets: list[frozenset]) -> None:
        uncached = [subset for subset in subsets if subset not in model_cache]
        model_cache.update(
            zip(
                uncached,
                trainer.fit([FitSpec(subset) for subset in uncached]),
                strict=True,
            )
        )

    selected, remaining = frozenset(), [
        predictor.name for predictor in trainer.design.predictors
    ]
    fit([selected, *(selected | {name} for name in remaining)])
    steps = [(None, model_cache[selected])]
    while remaining:
        if any(selected | {name} not in model_cache for name in remaining):
            # An extra pass costs more than an extra model, so also fit the next steps, assuming the ranking holds.
            fit(
                [
                    selected | {*remaining[:i], name}
                    for i in range(_LOOKAHEAD_STEPS)
                    for name in remaining[i:]
                ]
            )
        aic = {name: model_cache[selected | {name}].aic for name in remaining}
        tolerance = 1e-12 * model_cache[selected].aic
        best = min(
            name for name in remaining if aic[name] <= min(aic.values()) + tolerance
        )
        if aic[best] >= model_cache[selected].aic - tolerance:
            break
        selected, remaining = selected | {best}, sorted(
            aic.keys() - {best}, key=aic.get
        )
        steps.append((best, model_cache[selected]))
    return steps


def forward_selection(
    df: DataFrame, label: str, predictors: Sequence[Predictor]
) -> DataFrame:
    """Run forward stepwise selection from the intercept-only model until AIC stops improving. Break ties by name."""
    with logistic_trainer(df, label, predictors) as trainer:
        steps = _forward_steps(trainer)
    results = (
        (step, added, m.parameters, m.deviance, m.aic)
        for step, (added, m) in enumerate(steps)
    )
    schema = "step int, added string, parameters int, deviance double, aic double"
    return create_small_dataframe(df.sparkSession, results, schema)


def out_of_fold_scores(
    df: DataFrame, label: str, predictors: Sequence[Predictor], num_folds: int
) -> DataFrame:
    """Add ``probability``, predicted by a model trained on all rows outside the row's ``fold``."""
    fold_ids = range(1, num_folds + 1)
    with logistic_trainer(df, label, predictors, part="fold") as trainer:
        models = trainer.fit(
            [FitSpec(parts=set(fold_ids) - {fold_id}) for fold_id in fold_ids]
        )
    scored_df = score_by_part(df, "fold", dict(zip(fold_ids, models, strict=True)))
    return scored_df.select(
        *df.columns, to_probability(col("log_odds")).alias("probability")
    )


def backtest(
    df: DataFrame,
    label: str,
    predictors: Sequence[Predictor],
    period: str,
    min_train_rows: int,
) -> DataFrame:
    """Run an expanding-window backtest on each integer ``period`` with at least ``min_train_rows`` earlier rows.

    Rows with a level absent from their model's training data are not evaluated.
    """
    with logistic_trainer(df, label, predictors, part=period) as trainer:
        sizes = trainer.part_sizes
        train_periods = {
            current: [p for p in sizes if p < current] for current in sizes
        }
        test_periods = [
            current
            for current in sizes
            if sum(sizes[p] for p in train_periods[current]) >= min_train_rows
        ]
        models = dict(
            zip(
                test_periods,
                trainer.fit([FitSpec(parts=train_periods[p]) for p in test_periods]),
                strict=True,
            )
        )

    schema = f"`{period}` int, n_train bigint"
    if not models:
        return create_small_dataframe(
            df.sparkSession, [], f"{schema}, n_test bigint, auc double, log_loss double"
        )
    scored_df = score_by_part(df, period, models, unseen_as_baseline=False)
    pos = col("pos")
    neg = col("neg")
    log_odds = col("cutoff")
    log_loss = F.sum(
        pos * negative_log_probability(log_odds)
        + neg * negative_log_probability(-log_odds)
    ) / F.sum(pos + neg)
    metrics_df = roc_area(
        labelled_scores(scored_df, "log_odds", label, [period]),
        log_loss.alias("log_loss"),
    )
    all_periods_df = complete(
        metrics_df,
        ((current, model.n) for current, model in models.items()),
        schema,
        ["n"],
    )
    return all_periods_df.select(
        period, "n_train", col("n").alias("n_test"), "auc", "log_loss"
    )
