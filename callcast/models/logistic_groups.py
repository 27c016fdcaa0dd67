"""Per-group logistic regression for data with skewed group sizes.

Groups small enough for one task are fitted in parallel with a single shuffle. Larger groups stay distributed
and share the passes of a distributed fit. Both paths use the same Newton solver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    xxhash64,
)

from callcast.functions.flags import binary_label
from callcast.models.logistic_passes import Design
from callcast.models.logistic_training import FitSpec, logistic_trainer
from callcast.models.newton import NewtonSolver, likelihood_sums
from callcast.operators.encoding import INTERCEPT, Predictor
from callcast.operators.joins import lookup_join
from callcast.runtime import checkpoint, create_small_dataframe

ROWS_PER_TASK = 20_000
GROUPS_PER_BATCH = 50_000


def _estimates_schema(df: DataFrame, key: str) -> str:
    return f"`{key}` {dict(df.dtypes)[key]}, estimates array<double>"


def _fit_in_tasks(df: DataFrame, key: str, label: str, design: Design) -> DataFrame:
    terms = np.arange(len(design.terms))

    def fit_group(group: pa.Table) -> pa.Table:
        rows = design.rows(group, label)
        solver = NewtonSolver(
            likelihood_sums(rows, terms, np.zeros(len(terms)), len(terms)),
            terms,
            design.penalties,
        )
        while not solver.done:
            solver.advance(
                likelihood_sums(rows, solver.terms, solver.coefficients, len(terms))
            )
        estimates = dict(zip(solver.terms, solver.coefficients, strict=True))
        return pa.table(
            {
                key: group[key][:1],
                "estimates": [[estimates.get(term) for term in terms]],
            }
        )

    return df.groupBy(key).applyInArrow(fit_group, _estimates_schema(df, key))


def _fit_distributed(
    df: DataFrame, key: str, label: str, design: Design, group_keys: Sequence
) -> DataFrame:
    spark = df.sparkSession
    group_ids_df = create_small_dataframe(
        spark, enumerate(group_keys), f"_group int, `{key}` {dict(df.dtypes)[key]}"
    )
    # Range partitioning limits the groups per task while still spreading a large group across many tasks.
    partitioned_df = df.join(broadcast(group_ids_df), key).repartitionByRange(
        "_group", xxhash64(*df.columns)
    )
    with logistic_trainer(
        partitioned_df, label, design.predictors, part="_group"
    ) as trainer:
        models = trainer.fit(
            [FitSpec(parts=[group_id]) for group_id in range(len(group_keys))]
        )
    estimates = ([term.estimate for term in model.terms] for model in models)
    return create_small_dataframe(
        spark, zip(group_keys, estimates, strict=True), _estimates_schema(df, key)
    )


def fit_logistic_by_group(
    df: DataFrame,
    key: str,
    label: str,
    predictors: Sequence[Predictor],
    min_rows: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit one model per ``key``, returning ``n``, ``positives``, ``intercept`` and a coefficient per numeric predictor.

    Rows containing nulls are dropped. Coefficients are null for groups with fewer than ``min_rows`` rows, and for
    predictors that are constant within their group.
    """
    if any(predictor.categorical for predictor in predictors):
        raise ValueError("per-group fits take numeric predictors only")
    design = Design(predictors, {})
    selected_df = df.select(
        key,
        binary_label(label).alias(label),
        *(predictor.name for predictor in predictors),
    )
    # The row ID, made stable by the checkpoint, salts the hash so a large group's duplicate rows can span partitions.
    train_df = checkpoint(
        selected_df.withColumn("_row", monotonically_increasing_id())
    ).dropna()
    sizes_df = checkpoint(
        train_df.groupBy(key).agg(
            count("*").alias("n"), F.sum(label).alias("positives")
        )
    )
    eligible_df = sizes_df.where(col("n") >= min_rows)
    is_large = col("n") > rows_per_task

    small_groups_df = lookup_join(
        train_df.drop("_row"),
        eligible_df.where(~is_large).select(key),
        [key],
        "left_semi",
    )
    results_df = _fit_in_tasks(small_groups_df, key, label, design)
    large_group_keys = (
        row[key] for row in eligible_df.where(is_large).select(key).toLocalIterator()
    )
    for key_batch in batched(large_group_keys, GROUPS_PER_BATCH):
        results_df = results_df.union(
            _fit_distributed(train_df, key, label, design, key_batch)
        )

    names = [INTERCEPT, *(predictor.name for predictor in predictors)]
    estimate_cols = (
        col("estimates")[idx].alias(name) for idx, name in enumerate(names)
    )
    return sizes_df.join(results_df, key, "left").select(
        key, "n", "positives", *estimate_cols
    )
