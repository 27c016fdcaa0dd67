import pytest
from pyspark.sql.functions import col, lit

from callcast.operators.profiling import approx_profile, correlations, profile_table
from tests.support import collect_sorted_rows


def test_constant_column_correlation_is_null_despite_rounding_in_merged_means(spark):
    df = spark.range(49 * 4, numPartitions=4).withColumns(
        {"constant": lit(1), "mirror": -col("id")}
    )
    assert collect_sorted_rows(correlations(df, ["constant", "id", "mirror"])) == [
        ("constant", "id", 196, None),
        ("constant", "mirror", 196, None),
        ("id", "mirror", 196, pytest.approx(-1)),
    ]


def test_profiles_handle_special_characters_in_names_and_all_null_columns(spark):
    df = spark.range(11).select(
        col("id").alias("a.b`c"), lit(None).cast("string").alias("value")
    )
    assert collect_sorted_rows(profile_table(df)) == [
        ("a.b`c", "bigint", 11, 0, 11, "0", "10"),
        ("value", "string", 11, 11, 0, None, None),
    ]
    assert collect_sorted_rows(approx_profile(df)) == [
        ("a.b`c", 11, 0, 11),
        ("value", 11, 11, 0),
    ]
