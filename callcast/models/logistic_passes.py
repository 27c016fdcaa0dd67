"""A single distributed pass of logistic regression training.

Each task computes partial sums of the deviance, gradient and information matrix for every requested model,
and Spark aggregates them. Only the totals are collected; their size depends on the number of terms, not rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit

from callcast.functions.flags import binary_label, nan_as_null
from callcast.models.newton import RowBatch, Sums, likelihood_sums
from callcast.operators.encoding import INTERCEPT, Levels, Predictor, find_levels

LABEL, PART = "_label", "_part"


class Design:
    """Design matrix layout: the available ``terms``, as (predictor, level) pairs, and their ``penalties``.

    The intercept comes first, then numeric predictors, then categorical levels. The highest-cardinality predictor's
    levels come last, starting at ``first_wide``. ``spans`` maps each predictor to its range of term indices.
    """

    def __init__(self, predictors: Sequence[Predictor], levels: Levels) -> None:
        self.predictors = tuple(predictors)
        self._numbers = [
            predictor for predictor in predictors if not predictor.categorical
        ]
        categoricals = sorted(
            (p for p in predictors if p.categorical), key=lambda p: len(levels[p.name])
        )
        self._levels = {
            predictor.name: pd.Index(levels[predictor.name])
            for predictor in categoricals
        }

        self.terms = [(INTERCEPT, None)]
        self.spans = {}
        penalties = [0.0]
        for predictor in (*self._numbers, *categoricals):
            predictor_terms = [
                (predictor.name, level) for level in levels.get(predictor.name, [None])
            ]
            self.spans[predictor.name] = range(
                len(self.terms), len(self.terms) + len(predictor_terms)
            )
            self.terms += predictor_terms
            penalties += [predictor.penalty] * len(predictor_terms)
        self.penalties = np.array(penalties)
        self.first_wide = (
            self.spans[categoricals[-1].name].start if categoricals else len(self.terms)
        )

    def rows(self, table: pa.RecordBatch | pa.Table, label: str) -> RowBatch:
        numeric_values = [
            np.ones(len(table)),
            *(table[p.name].to_numpy() / p.unit for p in self._numbers),
        ]
        level_terms = np.full((len(self._levels), len(table)), len(self.terms))
        for row_terms, (name, level_index) in zip(
            level_terms, self._levels.items(), strict=True
        ):
            encoded = table[name].drop_null().dictionary_encode()
            terms = self.spans[name].start + level_index.get_indexer(
                encoded.dictionary.to_pandas()
            )
            row_terms[np.asarray(table[name].is_valid())] = terms[
                encoded.indices.to_numpy()
            ]
        return RowBatch(np.stack(numeric_values), level_terms, table[label].to_numpy())


class SumsRequest(NamedTuple):
    """A request for one model's likelihood sums: its training parts, terms and current coefficients."""

    parts: Collection[int]
    terms: np.ndarray
    coefficients: np.ndarray


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def pack_rows(
    df: DataFrame, label: str, predictors: Sequence[Predictor], part: str | None
) -> DataFrame:
    """Serialize each Arrow batch to one row with its distinct levels, dropping rows with null or NaN required values.

    Converting Spark rows to Arrow takes several times as long as a training pass, so cache this packed form.
    """
    categorical_cols = [
        predictor.name for predictor in predictors if predictor.categorical
    ]
    required_cols = [
        LABEL,
        PART,
        *(
            predictor.name
            for predictor in predictors
            if not predictor.is_shrunk_category
        ),
    ]

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                reduce(pc.and_, (batch[name].is_valid() for name in required_cols))
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
            ) as writer:
                writer.write_batch(batch.sort_by(PART))
            levels = {
                name: _to_single_list_array(batch[name].unique())
                for name in categorical_cols
            }
            yield pa.record_batch({"_rows": [sink.getvalue().to_pybytes()], **levels})

    part_col = col(part) if part else lit(0)
    predictor_cols = (
        p.name if p.categorical else nan_as_null(col(p.name)).alias(p.name)
        for p in predictors
    )
    selected_df = df.select(
        binary_label(label).alias(LABEL), part_col.alias(PART), *predictor_cols
    )
    level_fields = (
        f"`{name}` array<{dict(df.dtypes)[name]}>" for name in categorical_cols
    )
    return selected_df.mapInArrow(
        serialize_batches, ", ".join(["_rows binary", *level_fields])
    )


def build_design(packed_df: DataFrame, predictors: Sequence[Predictor]) -> Design:
    """Build a design covering every categorical level in the packed rows."""
    level_cols = packed_df.columns[1:]
    levels = (
        find_levels(packed_df.select(inline(arrays_zip(*level_cols))), predictors)
        if level_cols
        else {}
    )
    return Design(predictors, levels)


def _iter_parts(
    batches: Iterable[pa.RecordBatch], design: Design
) -> Iterator[tuple[int, RowBatch]]:
    """Deserialize a task's packed batches and yield ``(part_id, rows)`` for each part in each batch."""
    for payload in (value for batch in batches for value in batch["_rows"]):
        table = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        rows = design.rows(table, LABEL)
        part_ids, starts, sizes = np.unique(
            table[PART].to_numpy(), return_index=True, return_counts=True
        )
        for part_id, start, end in zip(
            part_ids.tolist(), starts, starts + sizes, strict=True
        ):
            yield part_id, RowBatch(*(values[..., start:end] for values in rows))


def _aggregate_sums(
    packed_df: DataFrame,
    design: Design,
    sums_fn: Callable[[int, RowBatch], dict[int, Sums]],
    totals: dict[int, Sums],
) -> None:
    """Apply ``sums_fn`` to each single-part batch, aggregate the results by key and write them into ``totals``."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = defaultdict(float)
        for part_batch in _iter_parts(batches, design):
            for key, sums in sums_fn(*part_batch).items():
                partial_sums[key] += sums.values
        for key, values in partial_sums.items():
            slots = np.flatnonzero(values)
            yield pa.record_batch(
                {
                    "number": np.full(len(slots), key),
                    "slot": slots,
                    "value": values[slots],
                }
            )

    partial_df = packed_df.select("_rows").mapInArrow(
        aggregate_partition, "number long, slot long, value double"
    )
    totals_table = (
        partial_df.groupBy("number", "slot").sum("value").toArrow().sort_by("number")
    )
    keys, slots, values = (column.to_numpy() for column in totals_table.columns)
    for key, start, size in zip(
        *np.unique(keys, return_index=True, return_counts=True), strict=True
    ):
        totals[int(key)].values[slots[start : start + size]] = values[
            start : start + size
        ]


def compute_initial_sums(packed_df: DataFrame, design: Design) -> dict[int, Sums]:
    """Compute each part's sums over all terms at zero coefficients. These can initialize any model."""
    num_terms = len(design.terms)

    def compute_batch_sums(part_id: int, rows: RowBatch) -> dict[int, Sums]:
        return {
            part_id: likelihood_sums(
                rows, np.arange(num_terms), np.zeros(num_terms), design.first_wide
            )
        }

    totals = defaultdict(lambda: Sums.zeros(num_terms, design.first_wide))
    _aggregate_sums(packed_df, design, compute_batch_sums, totals)
    return dict(sorted(totals.items()))


def compute_sums(
    packed_df: DataFrame, design: Design, requests: Sequence[SumsRequest]
) -> list[Sums]:
    """Compute the likelihood sums for all requests in a single pass."""
    requests_by_part, totals = defaultdict(list), {}
    for idx, (part_ids, terms, coefficients) in enumerate(requests):
        totals[idx] = Sums.zeros(
            len(terms), np.count_nonzero(terms < design.first_wide)
        )
        for part_id in part_ids:
            requests_by_part[part_id].append((idx, terms, coefficients))

    def compute_batch_sums(part_id: int, rows: RowBatch) -> dict[int, Sums]:
        return {
            idx: likelihood_sums(rows, *request, design.first_wide)
            for idx, *request in requests_by_part[part_id]
        }

    _aggregate_sums(packed_df, design, compute_batch_sums, totals)
    return list(totals.values())
