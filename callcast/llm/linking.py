"""From hashed candidates to groups of near duplicates, without a row for any pair of documents.

Near copies share many signatures, and may come by the million. So copies are first counted into one *item*, items
that look alike are given the same *home*, and each home is cut into bounded *blocks*. A home states each of its
signatures once. The blocks of homes that share one are compared exactly, as matrices, which yields only each item's
number of links and a spanning forest. Every pair of items meets in at most one such comparison, so the numbers add
up. Homes and blocks save work, and never lose a link. A home whose contents are provably too much its own for any link
with another meets none, whatever signatures a common line makes them share.

Comparing all blocks of a large home would take quadratic time. So the items within half the linking distance of its
centre move to a home of their own, its *core*. By the triangle inequality they all link with each other, and the
links between a core's blocks are counted without a comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from callcast.llm.arrays import Ragged, bounds_of, chunks, run_starts
from callcast.llm.buckets import (
    BUCKET_SCHEMA,
    bucket_count,
    contents_of,
    from_binary,
    into_buckets,
    to_binary,
)
from callcast.llm.components import connected_components
from callcast.llm.rows import KEY
from callcast.operators.joins import broadcast_if_small, lookup_join
from callcast.runtime import stored

BLOCK_BYTES = 1 << 21
BLOCK_ITEMS = 512
BYTES_PER_HASH = 6
# A home that fills no more blocks than this is cheaper to compare than to take a core from.
SMALL_HOME_BLOCKS = 16


class Similarity(Protocol):
    """A way to find and to check near duplicates."""

    #: How many items must share a landmark to be packed together.
    crowd: int
    #: How many landmarks an item has at most.
    n_landmarks: int
    #: The share of an item's landmarks that unrelated items may hold too, and that must not decide its home.
    stray_share: float
    #: The share of an item's numbers that are hashes which every partner holds too, or 0 if nothing is known.
    least_overlap: Fraction

    def decode(self, payloads: pa.Array) -> Ragged:
        """The numbers that stand for each payload in the other methods."""

    def landmarks(self, items: Ragged, count: int) -> Ragged:
        """Up to ``count`` hashes per item, of which its near copies are likely to share some."""

    def signatures(self, items: Ragged) -> Ragged:
        """Hashes per item, such that two items are candidates if they share one."""

    def linked(self, left: Ragged, right: Ragged) -> np.ndarray:
        """The exact verdict on every left item against every right item."""

    def centre(self, items: Ragged) -> np.ndarray:
        """The numbers of an imagined item that lies amid the given ones."""

    def central(self, items: Ragged, centre: np.ndarray) -> np.ndarray:
        """Whether each item lies within half the linking distance of ``centre``. Any two that do are linked."""


class _Block(NamedTuple):
    items: np.ndarray
    copies: np.ndarray
    contents: Ragged


class _Homes(NamedTuple):
    """All ``blocks``, and each ``home`` with every ``signature`` by which it may meet another."""

    blocks: DataFrame
    signed: DataFrame


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["weight"].to_numpy(), BLOCK_BYTES):
            yield batch[rows]


def _scoped(hashes: Ragged, scopes: pa.Array) -> Ragged:
    """Rows of hashes, made to differ between scopes."""
    return Ragged(
        hashes.values.view(np.int64) ^ scopes.to_numpy()[hashes.owners], hashes.bounds
    )


def _landmarks(
    similarity: Similarity, items: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunked(items):
        landmarks = similarity.landmarks(
            similarity.decode(chunk["payload"]), similarity.n_landmarks
        )
        lists = pa.ListArray.from_arrays(
            landmarks.bounds, _scoped(landmarks, chunk["scope"]).values
        )
        yield pa.record_batch({"item": chunk["item"], "landmarks": lists})


def _blocks(
    similarity: Similarity, items_by_home: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A block for each home in each chunk, named after its first item."""
    for chunk in _chunked(items_by_home):
        starts = np.flatnonzero(run_starts(chunk["home"].to_numpy()))
        contents = similarity.decode(chunk["payload"])
        bounds = np.append(starts, len(chunk))
        per_item = similarity.signatures(contents)
        per_block = Ragged(per_item.values, per_item.bounds[bounds]).distinct()
        blocks = {
            "home": chunk["home"].take(starts),
            "core": chunk["core"].take(starts),
            "block": chunk["item"].take(starts),
            "weight": np.add.reduceat(chunk["weight"].to_numpy(), starts),
            "shortest": np.minimum.reduceat(contents.lengths, starts),
            "members": pa.ListArray.from_arrays(
                bounds, chunk.select(["item", "copies", "payload"]).to_struct_array()
            ),
            "n_signatures": per_block.lengths,
            "signatures": to_binary(_scoped(per_block, chunk["scope"].take(starts))),
        }
        yield pa.record_batch(blocks)


def _homes(items: DataFrame, similarity: Similarity) -> DataFrame:
    """Each item's ``home``: the smallest item with which it shares a crowded landmark, stray landmarks aside.

    The largest crowds tend to have the smallest heads, so those are the ones passed over. Otherwise one common line
    would gather unrelated texts into a home that grows with the corpus, and all of them would be compared.
    """
    marks = stored(
        items.mapInArrow(
            partial(_landmarks, similarity), "item long, landmarks array<long>"
        )
    )
    marks = marks.select("item", explode("landmarks").alias("landmark"))
    crowds = marks.groupBy("landmark").agg(
        F.min("item").alias("head"), F.count("*").alias("size")
    )
    marks = lookup_join(
        marks, stored(crowds.where(col("size") >= similarity.crowd)), ["landmark"]
    )
    heads = marks.groupBy("item").agg(
        sort_array(collect_list(coalesce("head", "item"))).alias("heads")
    )
    home = get("heads", ((F.size("heads") - 1) * similarity.stray_share).cast("int"))
    return heads.select("item", home.alias("home"), lit(False).alias("core"))


def _pack(items: DataFrame, homes: DataFrame, similarity: Similarity) -> DataFrame:
    """Blocks of at most ``BLOCK_ITEMS`` items and ``BLOCK_BYTES``, unless one item is larger, with their signatures.

    Blocks are cut from the items in order of their homes, so a home of any size is spread over blocks and tasks.
    """
    in_order = items.join(homes, "item").sort("home", "item")
    member = f"struct<item: long, copies: long, payload: {items.schema['payload'].dataType.simpleString()}>"
    schema = f"home long, core boolean, block long, weight long, shortest long, members array<{member}>"
    return stored(
        in_order.mapInArrow(
            partial(_blocks, similarity),
            f"{schema}, n_signatures long, signatures binary",
        )
    )


def _centres(
    similarity: Similarity, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunked(blocks):
        contents = (
            similarity.decode(members.values.field("payload"))
            for members in chunk["members"]
        )
        yield pa.record_batch(
            {
                "home": chunk["home"],
                "centre": [similarity.centre(own).tobytes() for own in contents],
            }
        )


def _core_members(
    similarity: Similarity, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for home, members, centre in zip(
            batch["home"], batch["members"], batch["centre"], strict=True
        ):
            items = members.values.field("item")
            contents = similarity.decode(members.values.field("payload"))
            core = similarity.central(
                contents, np.frombuffer(centre.as_py(), contents.values.dtype)
            )
            yield pa.record_batch(
                {"item": items, "home": pa.repeat(home, len(items)), "core": core}
            )


def _split_homes(
    blocks: DataFrame, large: DataFrame, similarity: Similarity
) -> DataFrame:
    """Where the items of the ``large`` homes live once each home has a core, around the centre of its first block."""
    firsts = blocks.join(
        broadcast_if_small(large.select("block")), "block", "left_semi"
    )
    centres = stored(
        firsts.drop("signatures").mapInArrow(
            partial(_centres, similarity), "home long, centre binary"
        )
    )
    centred = lookup_join(blocks.select("home", "members"), centres, ["home"], "inner")
    members = stored(
        centred.mapInArrow(
            partial(_core_members, similarity), "item long, home long, core boolean"
        )
    )
    return members.withColumn(
        "home", when(col("core"), xxhash64("home")).otherwise(col("home"))
    )


def _core_links(blocks: DataFrame) -> DataFrame:
    """The links of each item of a core with the rows of all the core's other blocks."""
    rows = aggregate(
        "members.copies", lit(0).cast("long"), lambda total, copies: total + copies
    )
    cores = stored(
        blocks.where("core").select("home", "block", "members.item", rows.alias("rows"))
    )
    totals = cores.groupBy("home").agg(
        F.min("block").alias("reaches"), F.sum("rows").alias("all_rows")
    )
    links = (col("all_rows") - col("rows")).alias("links")
    return lookup_join(cores, totals, ["home"]).select(
        explode("item").alias("item"), "reaches", links
    )


def _by_bucket(hashes: Ragged, homes: pa.Array, buckets: int) -> pa.RecordBatch:
    order = np.argsort(hashes.values)
    holders = np.repeat(homes.to_numpy(), hashes.lengths)
    return pa.record_batch(into_buckets(hashes.values[order], holders[order], buckets))


def _signatures(
    buckets: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunked(blocks):
        yield _by_bucket(from_binary(chunk["signatures"]), chunk["home"], buckets)


def _contents(
    similarity: Similarity, buckets: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunked(blocks):
        contents = similarity.decode(chunk["members"].flatten().field("payload"))
        bounds = contents.bounds[bounds_of(chunk["members"].value_lengths().to_numpy())]
        yield _by_bucket(
            Ragged(contents.values, bounds).distinct(), chunk["home"], buckets
        )


def _repeated(values: np.ndarray) -> np.ndarray:
    again = ~run_starts(values)
    return again | np.roll(again, -1)


def _in_several_homes(bucket: pa.Table) -> pa.Table:
    hashes, homes = (values.view(np.int64) for values in contents_of(bucket))
    order = np.argsort(hashes)
    order = order[_repeated(hashes[order])]
    order = order[np.lexsort((homes[order], hashes[order]))]
    order = order[run_starts(hashes[order], homes[order])]
    order = order[_repeated(hashes[order])]
    return pa.table({"home": homes[order], "hash": hashes[order]})


def _shared(blocks: DataFrame, hashes: Callable, size: Column | str) -> DataFrame:
    """Each ``home`` with every ``hash`` that another has too. A block has about ``size`` of these ``hashes``."""
    buckets = bucket_count(blocks.sparkSession, blocks.agg(F.sum(size)).first()[0] or 0)
    stated = blocks.mapInArrow(partial(hashes, buckets), BUCKET_SCHEMA)
    return stated.groupBy("bucket").applyInArrow(
        _in_several_homes, "home long, hash long"
    )


def _signed(blocks: DataFrame, similarity: Similarity) -> DataFrame:
    """Each ``home`` with every ``signature`` that it shares, unless other homes hold too little of it for a link.

    Some signatures fall wholly within a common line, and would have all the homes that quote it meet each other.
    """
    signed = _shared(
        blocks.select("home", "weight", "n_signatures", "signatures"),
        _signatures,
        "n_signatures",
    )
    signed = stored(signed.toDF("home", "signature"))
    if not similarity.least_overlap:
        return signed

    suspects = blocks.join(
        broadcast_if_small(stored(signed.select("home").distinct())),
        "home",
        "left_semi",
    )
    contents = suspects.select("home", "weight", "members")
    held = (
        _shared(
            contents, partial(_contents, similarity), col("weight") / BYTES_PER_HASH
        )
        .groupBy("home")
        .count()
    )
    homes = (
        suspects.groupBy("home")
        .agg(F.min("shortest").alias("shortest"))
        .join(held, "home")
    )
    shared, whole = similarity.least_overlap.as_integer_ratio()
    return stored(
        signed.join(
            homes.where(whole * col("count") >= shared * col("shortest")),
            "home",
            "left_semi",
        )
    )


def _meetings(known: _Homes) -> DataFrame:
    """Every block as a ``host``, followed by the lighter blocks of its home and of homes that share a signature.

    The blocks of one core do not meet.
    """
    blocks = known.blocks
    signed = known.signed.repartition("signature")
    neighbours = signed.join(signed.toDF("host_home", "signature"), "signature").where(
        "home != host_home"
    )
    homes = (
        neighbours.select("home", "host_home")
        .union(blocks.where("NOT core").select("home", "home"))
        .distinct()
    )
    sizes = blocks.select("home", "block", "weight")
    pairs = homes.join(sizes, "home").join(
        sizes.toDF("host_home", "host", "host_weight"), "host_home"
    )
    pairs = pairs.where("weight < host_weight OR weight = host_weight AND block < host")
    guests = blocks.join(pairs.select("block", "host"), "block")
    meetings = (
        blocks.withColumn("host", col("block")).unionByName(guests).repartition("host")
    )
    is_guest = (col("block") != col("host")).alias("is_guest")
    return meetings.select("host", is_guest, "weight", "members").sortWithinPartitions(
        "host", "is_guest"
    )


def _forest(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For nodes numbered below ``size``, the smallest that each reaches over the given edges."""
    roots = np.arange(size)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[one] != roots[other]
        one = roots[one[apart]]
        other = roots[other[apart]]
    return roots


def _summary(host: _Block, guest: _Block, linked: np.ndarray) -> np.ndarray:
    """Three rows: the linked items, the smallest item that each reaches here, and the rows that it links with."""
    items, number = np.unique(
        np.concatenate([host.items, guest.items]), return_inverse=True
    )
    left, right = np.nonzero(linked)
    one = number[left]
    other = number[len(host.items) + right]
    links = np.zeros(len(items), np.int64)
    np.add.at(links, one, guest.copies[right])
    np.add.at(links, other, host.copies[left])
    return np.stack([items, items[_forest(len(items), one, other)], links])[
        :, links > 0
    ]


def _compare(
    similarity: Similarity, meetings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    host = None
    for chunk in _chunked(meetings):
        members = chunk["members"].flatten()
        bounds = bounds_of(chunk["members"].value_lengths().to_numpy())
        items = members.field("item").to_numpy()
        copies = members.field("copies").to_numpy()
        contents = similarity.decode(members.field("payload"))
        found = []
        # A comparison reads the whole host however small the guest, so a host's guests in one chunk go together.
        guests = chunk["is_guest"].to_numpy(zero_copy_only=False)
        parties = np.flatnonzero(run_starts(chunk["host"].to_numpy(), guests))
        bounds = [*bounds[parties].tolist(), len(items)]
        for is_guest, start, stop in zip(
            guests[parties], bounds[:-1], bounds[1:], strict=True
        ):
            block = _Block(
                items[start:stop], copies[start:stop], contents.rows(start, stop)
            )
            if is_guest:
                linked = similarity.linked(host.contents, block.contents)
            else:
                host = block
                linked = np.triu(similarity.linked(block.contents, block.contents), 1)
            if linked.any():
                found.append(_summary(host, block, linked))
        if found:
            yield pa.record_batch(
                list(np.hstack(found)), names=["item", "reaches", "links"]
            )


def _compared_links(blocks: DataFrame, similarity: Similarity) -> DataFrame:
    meetings = _meetings(_Homes(blocks, _signed(blocks, similarity)))
    return meetings.mapInArrow(
        partial(_compare, similarity), "item long, reaches long, links long"
    )


def _precedence() -> Column:
    return struct(col("id").isNull().alias("unnamed"), *KEY)


def count_copies(rows: DataFrame, *facts: str) -> DataFrame:
    """Each ``item`` among ``rows``, with ``facts`` about it, its number of ``copies`` and the ``first`` one's key."""
    named = rows.where(col("item").isNotNull()).groupBy("item", *facts)
    return stored(
        named.agg(F.count("*").alias("copies"), F.min(_precedence()).alias("first"))
    )


def find_links(items: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare the candidates among distinct ``items``: rows of item, scope, copies, payload and its size in bytes.

    Only items of the same scope can link. The result has a row per comparison or core in which an ``item`` found
    ``links``, with the smallest item that it ``reaches`` there.
    """
    weight = (
        greatest("bytes", lit(BLOCK_BYTES // BLOCK_ITEMS)).cast("long").alias("weight")
    )
    items = items.select("item", "scope", "copies", "payload", weight)
    blocks = _pack(items, stored(_homes(items, similarity)), similarity)
    sizes = blocks.groupBy("home").agg(
        F.min("block").alias("block"), F.sum("weight").alias("weight")
    )
    large = stored(sizes.where(col("weight") > SMALL_HOME_BLOCKS * BLOCK_BYTES))
    if large.isEmpty():
        return stored(_compared_links(blocks, similarity))

    split = _pack(items, _split_homes(blocks, large, similarity), similarity)
    blocks = blocks.join(
        broadcast_if_small(large.select("home")), "home", "left_anti"
    ).unionByName(split)
    return stored(_compared_links(blocks, similarity).unionByName(_core_links(split)))


def label_groups(rows: DataFrame, copies: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``rows``. A row without an item is a group of its own."""
    roots = connected_components(links.select("item", "reaches")).withColumnRenamed(
        "node", "item"
    )
    facts = copies.unionByName(links, allowMissingColumns=True).unionByName(
        roots, allowMissingColumns=True
    )
    items = facts.groupBy("item").agg(
        F.min("first").alias("first"),
        (F.sum(coalesce("copies", "links")) - 1).alias("n_links"),
        coalesce(F.min("root"), "item").alias("root"),
    )
    items = stored(items.where("n_links > 0"))
    leaders = stored(items.groupBy("root").agg(F.min("first").alias("leader")))
    grouped = stored(
        lookup_join(items, leaders, ["root"]).select("item", "n_links", "leader")
    )
    leader = coalesce("leader", _precedence())
    results = {
        "n_links": zeroifnull("n_links"),
        "component_id": leader["id"],
        "kept": leader == _precedence(),
    }
    return lookup_join(rows, grouped, ["item"]).withColumns(results).drop("leader")
