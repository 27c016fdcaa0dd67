from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from callcast.domain.feature_store import FeatureStore
from callcast.domain.history import CallHistory
from callcast.plans import loading, loading_sql
from callcast.sources.store import ROWS_PER_PAGE, JobOutputs
from callcast.sources.tables import read_calls
from tests.support import (
    SCHEMAS,
    add_file,
    assert_same_rows,
    parse_timestamp,
    make_call,
    measured,
    message,
    make_outcome,
    collect_sorted_rows,
    run_sql,
    stop_before_writing,
    write_tables,
)


def split_table_in_half(data_dir, table):
    rows = run_sql(f"SELECT * FROM {table}", data_dir)
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def test_every_call_is_written_unchanged_to_accepted_or_quarantine(
    spark, awkward_data, tmp_path
):
    validation_results = loading.validate_calls(
        spark, awkward_data, str(tmp_path)
    ).collect()
    accepted_df, quarantine_df, counts_df = (
        JobOutputs(spark, tmp_path).table(name).read()
        for name in ("accepted", "quarantine", "problem_counts")
    )
    assert_same_rows(
        accepted_df.union(quarantine_df.drop("problems")),
        run_sql("SELECT * FROM calls", awkward_data),
    )
    expected_counts = Counter(
        name
        for row in validation_results
        if not row.accepted
        for name in row.problems.split(",")
    )
    assert dict(counts_df.collect()) == expected_counts


def test_ingestion_is_idempotent_and_recovers_from_interruption(
    spark, awkward_data, tmp_path
):
    data_dir = str(tmp_path)
    out_dir = str(tmp_path / "out")
    first_batch, second_batch = split_table_in_half(awkward_data, "call_feed")
    add_file(data_dir, "call_feed", first_batch)
    with stop_before_writing("quarantine"):
        loading.ingest_call_feed(spark, data_dir, out_dir)
    add_file(data_dir, "call_feed", second_batch)
    for _ in range(2):
        loaded_df = loading.ingest_call_feed(spark, data_dir, out_dir)
        assert_same_rows(loaded_df, run_sql(loading_sql.INGEST_CALL_FEED, awkward_data))


def test_ingestion_partitions_by_date_and_quarantines_raw_invalid_messages(
    spark, tmp_path
):
    # The second start time is deliberately corrupted.
    data_dir = write_tables(
        tmp_path, call_feed=[message(1, 1), message(2, 2, call_start_time="01/03/2019")]
    )
    loading.ingest_call_feed(spark, data_dir, str(tmp_path / "out"))
    [partition_dir] = (tmp_path / "out/messages").glob("*/*/call_date=*")
    assert partition_dir.name == "call_date=2019-03-01"
    assert set(spark.read.parquet(str(partition_dir)).columns) >= set(
        SCHEMAS["call_feed"].names
    )
    quarantine_df = JobOutputs(spark, tmp_path / "out").table("quarantine").read()
    assert collect_sorted_rows(quarantine_df, "call_start_time", "status") == [
        ("01/03/2019", "no_start")
    ]


def test_ingestion_is_idempotent_for_dates_invalid_in_legacy_calendar(spark, tmp_path):
    start_times = ["0001-01-01", "1582-10-10", "9999-12-31 23:59:59"]
    data_dir = write_tables(
        tmp_path,
        call_feed=[
            message(n, n, call_start_time=text) for n, text in enumerate(start_times)
        ],
    )
    for _ in range(2):
        loaded_df = loading.ingest_call_feed(spark, data_dir, str(tmp_path / "out"))
        assert collect_sorted_rows(loaded_df, "call_start_time") == [
            (parse_timestamp(text),) for text in start_times
        ]


def test_upsert_is_atomic_and_idempotent(spark, awkward_data, tmp_path):
    outputs = JobOutputs(spark, tmp_path)
    with stop_before_writing("calls", skip=1):
        loading.upsert_calls(spark, awkward_data, str(tmp_path))
    original = run_sql("SELECT * FROM calls", awkward_data)
    assert_same_rows(
        outputs.table("calls").read().select(original.column_names), original
    )

    for _ in range(2):
        merged_df = loading.upsert_calls(spark, awkward_data, str(tmp_path))
        assert_same_rows(merged_df, run_sql(loading_sql.UPSERT_CALLS, awkward_data))

    history = CallHistory(outputs, read_calls(spark, awkward_data))
    existing_df = history.read().where("action <> 'inserted'")
    assert collect_sorted_rows(
        existing_df, "call_id", "agent_note"
    ) == collect_sorted_rows(original, "call_id", "agent_note")
    rejected_sql = f"SELECT message_id FROM ({loading_sql.INGEST_CALL_FEED}) WHERE status <> 'accepted'"
    assert_same_rows(
        history.rejected_messages.read().select("message_id"),
        run_sql(rejected_sql, awkward_data),
    )
    unmatched_sql = f"""
        SELECT * FROM call_outcomes ANTI JOIN ({loading_sql.UPSERT_CALLS}) USING (call_id)
        UNION SELECT * FROM call_outcomes WHERE core_topic IS NULL OR core_topic NOT IN (0, 1)
    """
    assert_same_rows(
        history.unmatched_outcomes.read(), run_sql(unmatched_sql, awkward_data)
    )


def test_refresh_resumes_from_interrupted_increment_and_processes_new_records(
    spark, awkward_data, tmp_path
):
    feed, new_feed = split_table_in_half(awkward_data, "call_feed")
    new_outcomes, outcomes = split_table_in_half(awkward_data, "call_outcomes")
    calls = run_sql("SELECT * FROM calls", awkward_data)
    data_dir = write_tables(
        tmp_path, calls=calls, call_feed=feed, call_outcomes=outcomes
    )
    out_dir = str(tmp_path / "out")
    with stop_before_writing("features", skip=2):
        loading.refresh_call_features(spark, data_dir, out_dir)
    for _ in range(2):
        refreshed_df = loading.refresh_call_features(
            spark, data_dir, out_dir, increments=1
        )
        assert len(JobOutputs(spark, out_dir).table("features").versions()) == 3
    before_restart, after_restart = (
        set(
            collect_sorted_rows(
                JobOutputs(spark, out_dir).table("applied_days").read(n)
            )
        )
        for n in (1, 2)
    )
    assert max(before_restart) < min(after_restart)
    assert_same_rows(refreshed_df, run_sql(loading_sql.REFRESH_CALL_FEATURES, data_dir))

    add_file(data_dir, "call_feed", new_feed)
    add_file(data_dir, "call_outcomes", new_outcomes)
    refreshed_df = loading.refresh_call_features(spark, data_dir, out_dir)
    assert_same_rows(
        refreshed_df, run_sql(loading_sql.REFRESH_CALL_FEATURES, awkward_data)
    )

    add_file(data_dir, "call_feed", [message(9_000, 9_000, "2019-06-01 12:00")])
    loading.refresh_call_features(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        JobOutputs(spark, out_dir).table("features").read(), "call_id"
    ) == [(9_000,)]


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_increments_update_only_affected_calls_and_are_order_independent(
    spark, tmp_path, order
):
    def create_df(table, rows):
        schema = spark.read.parquet(f"{data_dir}/{table}.parquet").schema
        return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]), schema)

    calls = [
        make_call(1),
        make_call(2, ticket_created=parse_timestamp("2019-03-01 09:00"), core_topic=0),
        make_call(3),
    ]
    data_dir = write_tables(tmp_path, calls=calls)
    increments = {
        "a": (
            [message(11, 1, "2019-04-02 12:00", call_start_time="2019-04-01")],
            [make_outcome(21, 4, 1), make_outcome(22, 2, 1)],
        ),
        "b": (
            [
                message(12, 1, "2019-04-01 12:00", call_start_time="2019-02-01"),
                message(13, 4),
            ],
            [],
        ),
    }
    store = FeatureStore(
        JobOutputs(spark, tmp_path / "out"), read_calls(spark, data_dir)
    )
    for name in order:
        increment_dfs = create_df("call_feed", increments[name][0]), create_df(
            "call_outcomes", increments[name][1]
        )
        assert store.apply(name, *increment_dfs) and not store.apply(
            name, *increment_dfs
        )
        assert (3,) not in collect_sorted_rows(store.features.table.read(), "call_id")
    assert collect_sorted_rows(
        store.features.read(),
        "call_id",
        "call_month",
        "core_topic",
        "core_ticket_already_open",
    ) == [
        (1, "2019-04", 1, 0),
        (2, "2019-03", 1, 1),
        (3, "2019-03", 1, 0),
        (4, "2019-03", 1, 0),
    ]


def test_input_column_named_problems_is_preserved_in_both_outputs(spark, tmp_path):
    calls = pa.Table.from_pylist(
        [make_call(1), make_call(2, call_source=None)], SCHEMAS["calls"]
    )
    add_file(
        tmp_path, "calls", calls.append_column("Problems", [["noise", "no heating"]])
    )
    validation_df = loading.validate_calls(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(validation_df) == [
        (1, True, ""),
        (2, False, "no_source"),
    ]
    accepted_df, quarantine_df = (
        JobOutputs(spark, tmp_path / "out").table(name).read()
        for name in ("accepted", "quarantine")
    )
    assert collect_sorted_rows(accepted_df, "Problems") == [("noise",)]
    assert collect_sorted_rows(quarantine_df, "Problems", "problems_") == [
        ("no heating", "no_source")
    ]


def test_unmatched_outcomes_are_identical_after_single_or_multiple_upserts(
    spark, tmp_path
):
    outcomes = [
        make_outcome(1, 7, 0),
        make_outcome(2, 7, 1),
        make_outcome(3, 7, -1),
        make_outcome(4, 8, 1),
        make_outcome(5, None, 1),
    ]
    data_dir = write_tables(tmp_path, calls=[make_call(1)], call_outcomes=outcomes)
    loading.upsert_calls(spark, data_dir, str(tmp_path / "several"))
    add_file(
        data_dir, "call_feed", [message(1, 7), message(2, 8, call_start_time=None)]
    )
    for name in ("one", "several"):
        merged_df = loading.upsert_calls(spark, data_dir, str(tmp_path / name))
        assert collect_sorted_rows(merged_df, "call_id", "core_topic") == [
            (1, 1),
            (7, 1),
        ]
        history = CallHistory(
            JobOutputs(spark, tmp_path / name), read_calls(spark, data_dir)
        )
        assert collect_sorted_rows(history.unmatched_outcomes.read(), "outcome_id") == [
            (3,),
            (4,),
            (5,),
        ]


def test_single_record_refresh_reads_one_history_page_and_skips_processed_logs(
    spark, tmp_path
):
    seed_dir = write_tables(
        tmp_path / "seed", calls=[make_call(1)], call_feed=[message(1, 1)]
    )
    calls = run_sql(
        "SELECT calls.* REPLACE (range AS call_id) FROM calls, range(60000) ORDER BY hash(range)",
        seed_dir,
    )
    feed_sql = "SELECT call_feed.* REPLACE (range AS call_id, range AS message_id) FROM call_feed, range(60000, 80000)"
    data_dir = write_tables(
        tmp_path / "odd folder 100%", calls=calls, call_feed=run_sql(feed_sql, seed_dir)
    )
    loading.refresh_call_features(spark, data_dir, str(tmp_path / "out"))
    add_file(data_dir, "call_feed", [message(1, 31_000, call_source="fax")])
    with measured(spark) as metrics:
        features_df = loading.refresh_call_features(
            spark, data_dir, str(tmp_path / "out")
        )
    assert metrics.read < 1.5 * ROWS_PER_PAGE and metrics.written < 10
    assert (
        collect_sorted_rows(features_df.where("call_source = 'fax'"), "call_id")
        == [(31_000,)]
        and features_df.count() == 80_000
    )


def test_feature_history_reconstructs_point_in_time_snapshots(
    spark, awkward_data, tmp_path
):
    versions = collect_sorted_rows(
        loading.call_feature_history(spark, awkward_data, str(tmp_path))
    )
    for previous, current in pairwise(versions):
        if previous[0] == current[0]:
            assert (current[1], current[2]) == (
                previous[1] + 1,
                previous[3],
            ) and previous[4:] != current[4:]
        else:
            assert (current[1], previous[3]) == (1, None)
    change_times = sorted({version[2] for version in versions} - {None})
    for i, as_of in enumerate(
        [
            parse_timestamp("2000-01-01"),
            *change_times[:: len(change_times) // 4],
            change_times[-1],
        ]
    ):
        as_of_filter = f"<= '{as_of}'"
        filters = {
            "calls": "true",
            "call_feed": f"sent_at {as_of_filter}",
            "call_outcomes": f"recorded_at {as_of_filter}",
        }
        tables = {
            name: run_sql(f"FROM {name} WHERE {condition}", awkward_data)
            for name, condition in filters.items()
        }
        expected = run_sql(
            loading_sql.REFRESH_CALL_FEATURES, write_tables(tmp_path / str(i), **tables)
        )
        snapshot_df = loading.rebuild_with_saved_versions(
            spark, str(tmp_path), str(as_of)
        )
        assert_same_rows(snapshot_df, expected.drop_columns("call_month"))


def test_new_version_is_created_only_on_state_change(spark, tmp_path):
    days = [f"2019-04-0{day} 00:00" for day in range(1, 6)]
    feed = [
        message(1, 1, days[0]),
        message(2, 1, days[1], call_source="app"),
        message(3, 1, days[3]),
    ]
    feed += [
        message(4, 2, days[2]),
        message(5, 1, days[4], call_source="app"),
        message(6, 1, days[4]),
    ]
    outcomes = [
        make_outcome(1, 1, 0, days[1]),
        make_outcome(2, 1, 1, days[3]),
        make_outcome(3, 2, 1, days[0]),
        make_outcome(4, 3, 1),
    ]
    data_dir = write_tables(
        tmp_path, calls=[make_call(1)], call_feed=feed, call_outcomes=outcomes
    )
    versions_df = loading.call_feature_history(spark, data_dir)
    assert collect_sorted_rows(
        versions_df,
        "call_id",
        "version",
        "valid_from",
        "valid_to",
        "call_source",
        "core_topic",
    ) == [
        (1, 1, None, parse_timestamp(days[1]), "web", 1),
        (1, 2, parse_timestamp(days[1]), parse_timestamp(days[3]), "app", 0),
        (1, 3, parse_timestamp(days[3]), None, "web", 1),
        (2, 1, parse_timestamp(days[2]), None, "web", 1),
    ]
