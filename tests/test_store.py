from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, xxhash64

from callcast.runtime import (
    cached,
    require_collectable,
    scratch_folder,
    shared_folder,
    create_small_dataframe,
)
from callcast.sources.store import ROWS_PER_PAGE, KeyedTable, JobOutputs
from tests.support import (
    measured,
    get_physical_plan,
    collect_sorted_rows,
    stop_before_writing,
)

SCHEMA = "id int, month string"


@pytest.fixture
def outputs(spark, tmp_path):
    return JobOutputs(spark, tmp_path)


def test_failed_write_preserves_previous_version(spark, outputs):
    table = outputs.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2))
    with pytest.raises(Exception, match="task failed on purpose"):
        table.write(
            spark.range(9).where(
                assert_true(col("id") < 8, "task failed on purpose").isNull()
            )
        )
    with stop_before_writing("numbers"):
        table.write(spark.range(3))
    assert table.read().count() == 2

    table.write(spark.range(5))
    assert (table.read().count(), table.read(1).count()) == (5, 2)


def test_upserts_replace_by_key_across_partitions_and_compactions(spark, outputs):
    table = KeyedTable(
        outputs.table("calls", ["month"], SCHEMA), ["id"], compact_after=3
    )
    expected = {1: "01", None: "01"}
    assert table.read().count() == 0
    table.initialise(create_small_dataframe(spark, expected.items(), SCHEMA))
    for batch_id, changes in enumerate(
        [{1: "02"}, {}, {None: "03", 2: None}, {1: "04"}, {2: "05", 1: None}]
    ):
        table.upsert(
            create_small_dataframe(spark, changes.items(), SCHEMA), f"change-{batch_id}"
        )
        expected |= changes
        assert sorted(map(repr, collect_sorted_rows(table.read()))) == sorted(
            map(repr, expected.items())
        )
    assert [version.label for version in table.table.versions()].count("snapshot") == 2
    assert table.has("change-0") and not table.has("change-9")
    assert collect_sorted_rows(
        table.read(within=create_small_dataframe(spark, [(2,)], "id int"))
    ) == [(2, "05")]


def test_small_upserts_and_deletes_merge_without_rewriting_snapshot(spark, outputs):
    df = spark.range(200_000).select(
        "id", xxhash64("id").alias("value"), lit(False).alias("gone")
    )
    table = KeyedTable(
        outputs.table("large", schema=df.schema),
        ["id"],
        compact_after=2,
        deleted="gone",
    )
    table.initialise(df.repartition(5))
    with measured(spark) as metrics:
        for change in [
            (7, 1, False),
            (150_000, 2, True),
            (7, 3, False),
            (-1, 4, False),
        ]:
            table.upsert(create_small_dataframe(spark, [change], df.schema))
        actual = collect_sorted_rows(
            table.read(
                within=create_small_dataframe(
                    spark, [(-1,), (7,), (150_000,)], "id long"
                )
            )
        )
    assert (
        actual == [(-1, 4), (7, 3)]
        and metrics.written < 20
        and metrics.read < 3 * ROWS_PER_PAGE
    )
    assert table.read().count() == 200_000 and table.last_upsert() == "upsert"


def test_require_collectable_enforces_driver_max_result_size(spark):
    require_collectable(spark, 1 << 20, "a model")
    with pytest.raises(
        ValueError, match="a model may take .* spark.driver.maxResultSize"
    ):
        require_collectable(spark, 1 << 40, "a model")


def test_partition_filter_prunes_snapshot_partitions(spark, outputs):
    table = KeyedTable(outputs.table("calls", ["month"], SCHEMA), ["id"])
    table.initialise(
        create_small_dataframe(spark, [(1, "01"), (2, "01"), (3, "02")], SCHEMA)
    )
    table.upsert(create_small_dataframe(spark, [(2, "02")], SCHEMA))
    january_df = table.read().where("month = '01'")
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        january_df
    ) and collect_sorted_rows(january_df) == [(1, "01")]


def test_write_rejects_unsafe_labels_and_reserved_column_names(spark, outputs):
    with pytest.raises(ValueError, match="label"):
        outputs.table("numbers").write(spark.range(1), "../elsewhere")
    with pytest.raises(ValueError, match="version"):
        outputs.write("numbers", spark.range(1).toDF("Table_Version"))


def test_checkpoint_dir_is_used_for_scratch_and_required_on_cluster(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(7)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
