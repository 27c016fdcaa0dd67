"""Feature screening for label leakage and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, log, when

from callcast.functions.flags import is_binary
from callcast.operators.encoding import value_counts
from callcast.operators.joins import complete
from callcast.operators.ordering import descending_key, running_totals
from callcast.operators.roc import auc_aggregate, class_sums


def label_leak_scan(
    df: DataFrame, columns: Sequence[str], label_col: str, min_pure_rows: int = 30
) -> DataFrame:
    """Measure how well each column alone predicts a 0/1 label, treating each value (including null) as a level.

    ``auc`` is the ROC AUC when each row is scored by its level's positive rate. ``pure_rows`` counts the
    rows in single-class levels with at least ``min_pure_rows`` rows, the strongest indicator of leakage.
    """
    class_counts = count_if(col(label_col) == 1).alias("pos"), count_if(
        col(label_col) == 0
    ).alias("neg")
    levels = value_counts(df.where(is_binary(col(label_col))), columns, *class_counts)
    level_size = col("pos") + col("neg")
    is_pure = (level_size >= min_pure_rows) & (least("pos", "neg") == 0)
    score_counts = levels.groupBy(
        "column_name", (col("pos") / level_size).alias("score")
    ).agg(
        *class_sums(),
        count("*").alias("levels"),
        F.sum(when(is_pure, level_size)).alias("pure_rows"),
    )
    sweep_df = running_totals(
        score_counts, ["column_name"], [descending_key("score")], ["pos"]
    )
    results = sweep_df.groupBy("column_name").agg(
        F.sum("levels").alias("levels"),
        auc_aggregate(tp="pos_through").alias("auc"),
        F.sum("pure_rows").alias("pure_rows"),
    )
    return complete(
        results, zip(columns), "column_name string", ["levels", "pure_rows"]
    )


def population_stability(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI), treating each value (including null) as a bin.

    Bin counts in both datasets are smoothed by adding 0.5, which keeps the index finite. ``unseen_rows``
    counts the current rows in bins that have no baseline rows.
    """
    combined = baseline_df.select(*columns, lit(False).alias("is_new")).union(
        current_df.select(*columns, lit(True))
    )
    bins = value_counts(
        combined,
        columns,
        count_if(~col("is_new")).alias("old"),
        count_if("is_new").alias("new"),
    )
    expected = col("old") + 0.5
    actual = col("new") + 0.5
    # Each dataset's proportions sum to 1, so the totals inside the logarithm cancel and one aggregation is enough.
    log_ratio = log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    results = bins.groupBy("column_name").agg(
        count("*").alias("bins"),
        greatest(psi, lit(0.0)).alias("stability_index"),
        F.sum(when(col("old") == 0, col("new"))).alias("unseen_rows"),
    )
    return complete(
        results,
        zip(columns),
        "column_name string",
        ["bins", "stability_index", "unseen_rows"],
    )
