"""Jobs that sample, split and exclude calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callcast.domain.features import KEY, LABEL, build_feature_table
from callcast.operators import joins, sampling
from callcast.operators.records import require_partition, require_unique_key
from callcast.operators.sampling import DEFAULT_SEED, TRAIN_SHARE
from callcast.sources.schemas import (
    CALL_EXCLUSIONS,
    CALL_FEED,
    CALL_OUTCOMES,
    CALL_SCORES,
)
from callcast.sources.store import JobOutputs
from callcast.sources.tables import read_calls, read_table

_MESSAGE_COLUMNS = ("message_id", "sent_at", KEY, "call_source")


def three_way_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the feature table into exactly 60% train, 30% test and 10% validation.

    Writes ``sets``, partitioned by split, then checks the written rows to verify that every call is in
    exactly one split. Raises if the input has a null or duplicate ``call_id``.
    """
    features = build_feature_table(read_calls(spark, data_dir))
    require_unique_key(features, KEY)
    splits = JobOutputs(spark, out_dir).publish(
        "sets", sampling.three_way_split(features, KEY, seed), ["split"]
    )
    require_partition(features, splits, KEY)
    return splits.select(KEY, LABEL, "split")


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the calls 60/30/10, stratified by label (including null), so all splits have the same class balance."""
    return sampling.stratified_split(
        read_calls(spark, data_dir).select(KEY, LABEL), KEY, [LABEL], seed
    )


def sample_fraction(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    fraction: float = TRAIN_SHARE,
) -> DataFrame:
    """Return an exact-size random sample of the feed, treating duplicate messages as separate rows."""
    feed = read_table(spark, data_dir, CALL_FEED).select(*_MESSAGE_COLUMNS)
    return sampling.sample_fraction(feed, fraction, seed=seed)


def exclude_keys(
    spark: SparkSession, data_dir: str, list_name: str = "opt_out"
) -> DataFrame:
    """Anti-join the feed against an exclusion list. A null in the list excludes rows with a null ``call_id``."""
    exclusions = read_table(spark, data_dir, CALL_EXCLUSIONS).where(
        col("list_name") == list_name
    )
    return joins.exclude_keys(
        read_table(spark, data_dir, CALL_FEED).select(*_MESSAGE_COLUMNS),
        exclusions,
        KEY,
    )


def exclude_keys_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with no exclusion, score or outcome record, as an uncontaminated pool for validation."""
    calls = read_calls(spark, data_dir, "hotel_id").select(
        KEY, "call_start_time", "hotel_id", LABEL
    )
    exclusion_dfs = [
        read_table(spark, data_dir, spec)
        for spec in (CALL_EXCLUSIONS, CALL_SCORES, CALL_OUTCOMES)
    ]
    return joins.exclude_keys_multi(calls, exclusion_dfs, KEY, unique=True)
