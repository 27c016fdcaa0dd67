import numpy as np
import pytest
from pyspark.ml.feature import IndexToString
from pyspark.sql.functions import col, lit, when

from callcast.functions.times import WEEKDAYS
from callcast.operators.encoding import (
    Predictor,
    as_categorical,
    as_unordered,
    category_levels,
    design_matrix,
    find_levels,
    infer_predictors,
)
from callcast.operators.quantiles import bin_edges
from callcast.runtime import create_small_dataframe
from tests.support import get_physical_plan, collect_sorted_rows

DAY_PREDICTOR = Predictor("day", categorical=True, order=WEEKDAYS)
CODE_PREDICTOR = Predictor("code", categorical=True)


@pytest.fixture
def rows(spark):
    return create_small_dataframe(
        spark,
        [(1, "Fri", 10), (2, "Tue", 9), (3, "Fri", None)],
        "id int, day string, code int",
    )


def test_declared_order_is_preserved_and_unused_levels_are_dropped():
    assert as_unordered(["Sat", "later", "Mon", "Sat"], WEEKDAYS) == [
        "Mon",
        "Sat",
        "later",
    ]


def test_levels_are_ordered_by_declaration_or_by_value(rows):
    assert find_levels(rows, [DAY_PREDICTOR, CODE_PREDICTOR, Predictor("id")]) == {
        "day": ["Tue", "Fri"],
        "code": [9, 10],
    }


def test_predictors_are_inferred_from_remaining_column_types(rows):
    assert infer_predictors(rows, "id") == [
        Predictor("day", categorical=True),
        Predictor("code"),
    ]


def test_level_indices_can_be_decoded_by_mllib(rows):
    encoded_df = as_categorical(rows, [DAY_PREDICTOR])
    decoded_df = IndexToString(inputCol="day_index", outputCol="decoded").transform(
        encoded_df
    )
    assert collect_sorted_rows(decoded_df, "id", "day_index", "decoded") == [
        (1, 2, "Fri"),
        (2, 1, "Tue"),
        (3, 2, "Fri"),
    ]


def test_design_matrix_uses_lowest_observed_level_as_baseline(rows):
    assert collect_sorted_rows(
        design_matrix(rows.dropna(), "id", [DAY_PREDICTOR, CODE_PREDICTOR])
    ) == [
        (1, "code=10", 1),
        (1, "day=Fri", 1),
        (1, "intercept", 1),
        (2, "intercept", 1),
    ]


@pytest.mark.parametrize("size", [3, 5_000])
def test_indices_and_metadata_are_consistent_at_low_and_high_cardinality(spark, size):
    codes_df = spark.range(size).toDF("code")
    assert (
        category_levels(codes_df, [CODE_PREDICTOR])
        .where(col("level_index") == col("level") + 1)
        .count()
        == size
    )
    encoded_df = as_categorical(
        codes_df.withColumn("day", when(col("code") > 0, "Mon")),
        [CODE_PREDICTOR, DAY_PREDICTOR],
    )
    assert collect_sorted_rows(encoded_df, "code_index", "day_index", "code") == [
        (n + 1, 1 if n else None, n) for n in range(size)
    ]
    ml_attrs = [
        encoded_df.schema[name].metadata["ml_attr"]
        for name in ("code_index", "day_index")
    ]
    assert ml_attrs == [
        {"type": "nominal", "vals": ["__unknown", *levels]}
        for levels in (map(str, range(size)), ["Mon"])
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_bin_edges_adapt_to_value_distribution(spark):
    columns = {
        "signed": col("id") - 5_000,
        "far_from_zero": col("id") + 1_500_000_000,
        "rare_zero": (col("id") > 3).cast("int"),
        "constant": lit(4),
    }
    df = spark.range(10_000).withColumns(columns)
    edges = bin_edges(df, list(columns), 10)
    assert edges["rare_zero"] == [0] and edges["constant"] == []
    for name in ("signed", "far_from_zero"):
        assert len(edges[name]) == 9 and np.allclose(
            np.diff(edges[name]), 1_000, rtol=0.1
        )
    assert bin_edges(df.repartition(3), list(columns), 10) == edges
