"""Exact Jaccard similarity self-join of documents on word shingles.

PartEnum signatures generate candidate pairs, which are verified against the full shingle sets. Each signature covers
only a few shingles, so documents that merely share boilerplate would often collide. To avoid those comparisons, a
prefilter prunes sets with too many shingles that occur in no other set, since they cannot have a match.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64, zeroifnull

from callcast.llm.arrays import RaggedArray, mix64, run_starts
from callcast.llm.buckets import (
    BUCKET_SCHEMA,
    bucket_count,
    unpack_bucket,
    partition_into_buckets,
)
from callcast.llm.linking import count_copies, find_links, label_groups
from callcast.llm.part_enum import PartEnum
from callcast.llm.rows import KEY, key_schema, to_keyed_rows, unpack_rows
from callcast.llm.text import map_texts
from callcast.operators.joins import broadcast_if_small, null_safe_join
from callcast.operators.records import latest_per_key
from callcast.runtime import stored

_MULTIPLE_OWNERS = 0


def _fingerprints(shingle_sets: RaggedArray) -> np.ndarray:
    return mix64(shingle_sets.sums()).view(np.int64)


def _fingerprint_docs(docs: DataFrame, part_enum: PartEnum) -> DataFrame:
    """Return each document's key, shingle count and shingle set fingerprint (``item``, null for an empty set)."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = part_enum.decode(batch["text"])
        fingerprints = pa.array(
            _fingerprints(shingle_sets), mask=shingle_sets.lengths == 0
        )
        return {
            "id": batch["id"],
            "digest": batch["digest"],
            "n_shingles": shingle_sets.lengths,
            "item": fingerprints,
        }

    return map_texts(
        docs.select(*KEY, "text"),
        fingerprint_batch,
        f"{key_schema(docs)}, n_shingles long, item long",
    )


def _shingle_owners(
    shingles: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the item containing each, or ``_MULTIPLE_OWNERS`` if it is shared."""
    order = np.argsort(shingles)
    shingles, items = shingles[order], items[order]
    is_run_start = run_starts(shingles)
    starts = np.flatnonzero(is_run_start)
    owners = items[starts]
    owners[
        np.searchsorted(starts, np.flatnonzero(run_starts(items) & ~is_run_start)) - 1
    ] = _MULTIPLE_OWNERS
    return shingles[starts], owners


def _filter_candidates(
    items: DataFrame, texts: DataFrame, part_enum: PartEnum, reach: float
) -> DataFrame:
    """Return the ``items`` that may have a match in ``texts``, sampling a fraction ``reach`` of the shingle hashes.

    Sampling and hash collisions can only undercount the shingles unique to an item, so there are no false negatives.
    """
    total_shingles = items.agg(F.sum("n_shingles")).first()[0] or 0
    truncated_bits = max(0, 59 - total_shingles.bit_length())
    num_buckets = bucket_count(items.sparkSession, reach * total_shingles)

    def bucket_shingle_owners(batch: pa.RecordBatch) -> dict:
        shingle_sets = part_enum.decode(batch["text"])
        sampled = shingle_sets.where((shingle_sets.values & 0xFF) < 256 * reach)
        owners = np.repeat(_fingerprints(shingle_sets).view(np.uint64), sampled.lengths)
        return partition_into_buckets(
            *_shingle_owners(
                sampled.values >> truncated_bits << truncated_bits, owners
            ),
            num_buckets,
        )

    def count_private_shingles(bucket: pa.Table) -> pa.Table:
        _, owners = _shingle_owners(*unpack_bucket(bucket))
        return pa.table(
            partition_into_buckets(
                *np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True),
                num_buckets,
            )
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        owners, counts = unpack_bucket(bucket)
        owners, owner_indices = np.unique(owners, return_inverse=True)
        return pa.table(
            {
                "item": owners.view(np.int64),
                "private": np.bincount(owner_indices, counts).astype(np.int64),
            }
        )

    # Pre-aggregate shingles per batch and items per bucket so that common phrases and long texts do not cause skew.
    bucketed_shingles = map_texts(
        texts.select("text"), bucket_shingle_owners, BUCKET_SCHEMA
    )
    partial_counts = bucketed_shingles.groupBy("bucket").applyInArrow(
        count_private_shingles, BUCKET_SCHEMA
    )
    private_counts = partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts, "item long, private long"
    )
    numerator, denominator = part_enum.threshold.as_integer_ratio()
    can_meet_threshold = denominator * (
        col("n_shingles") - zeroifnull("private")
    ) >= numerator * col("n_shingles")
    return stored(
        items.join(private_counts, "item", "left")
        .where(can_meet_threshold)
        .drop("private")
    )


def _group_near_duplicates(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    part_enum = PartEnum(Fraction(threshold).limit_denominator(10_000), shingle_words)
    fingerprinted_docs = stored(_fingerprint_docs(docs, part_enum))
    copy_counts = count_copies(fingerprinted_docs, "n_shingles")

    # A sample of the hashes is enough to prune mostly unique texts. A second pass checks the rest using all hashes.
    candidates = _filter_candidates(
        copy_counts, docs, part_enum, reach=1.5 * (1 - threshold)
    )
    representatives = broadcast_if_small(
        candidates.select("first.id", "first.digest", "item", "copies")
    )
    texts = null_safe_join(docs, representatives, KEY, "inner").select(
        "item", "copies", "text"
    )
    texts = stored(texts.dropDuplicates(["item"]))
    candidates = broadcast_if_small(
        _filter_candidates(candidates, texts, part_enum, reach=1).select("item")
    )

    items = texts.join(candidates, "item", "left_semi").withColumnRenamed(
        "text", "payload"
    )
    items = items.withColumns(
        {"scope": lit(0).cast("long"), "bytes": octet_length("payload")}
    )
    return label_groups(fingerprinted_docs, copy_counts, find_links(items, part_enum))


def group_by_jaccard(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Group documents into connected components, linking pairs with shingle Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms a single
    shingle, and a null or wordless text matches nothing. Shingles and sets are identified by 64-bit hashes.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``n_links`` (the number of other directly linked rows, including exact duplicates and repeated rows) and ``kept``
    (true for the component's first document). Null ids sort last, and ties on id are broken by text digest.
    """
    groups = _group_near_duplicates(
        to_keyed_rows(docs, id_col, text_col), threshold, shingle_words
    )
    return groups.select(
        col("id").alias(id_col), "n_shingles", "component_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Keep the first row of each ``group_by_jaccard`` group, preserving all columns.

    Wordless documents match nothing and are retained. Ties between rows with the same id and text break on a row hash.
    """
    keyed_docs = to_keyed_rows(docs, id_col, text_col)
    key_counts = (
        _group_near_duplicates(keyed_docs, threshold, shingle_words)
        .groupBy(*KEY, "kept")
        .count()
    )
    duplicate_keys = stored(key_counts.where("NOT kept OR count > 1"))

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        return null_safe_join(
            keyed_docs.drop("text"), broadcast_if_small(keys.select(*KEY)), KEY, how
        )

    tied_rows = join_on_keys(duplicate_keys.where("kept"), "left_semi").withColumn(
        "pick", xxhash64(col("row").cast("string"))
    )
    return unpack_rows(
        join_on_keys(duplicate_keys, "left_anti").union(
            latest_per_key(tied_rows, KEY, ["pick"]).drop("pick")
        )
    )
