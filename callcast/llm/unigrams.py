"""A word unigram model with add-one smoothing, used as the baseline for language model scores."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, when, zeroifnull

from callcast.llm.arrays import CHUNK_BYTES, RaggedArray
from callcast.llm.rows import KEY, key_schema
from callcast.llm.text import Words, map_texts, text_chunks
from callcast.operators.joins import null_safe_join
from callcast.runtime import checkpoint

MAX_COMMON_WORDS = 1 << 21


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` (a 64-bit hash) in the ``text`` column. Null is the end-of-text token."""

    def count_chunk_words(chunk: pa.RecordBatch) -> dict:
        hashes = np.concatenate(
            [
                Words.of(chunk["text"][row_slice]).hashes.values
                for row_slice in text_chunks(chunk["text"])
            ]
        )
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        tokens = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
        return {"word": tokens, "count": np.append(counts, len(chunk))}

    counts = map_texts(
        texts.select("text"),
        count_chunk_words,
        "word long, count long",
        16 * CHUNK_BYTES,
    )
    return checkpoint(counts.groupBy("word").agg(F.sum("count").alias("count")))


def unigram_scores(
    docs: DataFrame, counts: DataFrame, max_common: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``base_score`` for each key in ``docs``.

    A text's tokens are its words plus an end-of-text token. Fewer than ``max_common`` words can have a relative
    frequency above ``1 / max_common``, so their counts are sent to every task. Only rare words require a join.
    """
    end_count = F.sum(when(col("word").isNull(), col("count")))
    total_tokens, vocab_size, end_count = (
        value or 0
        for value in counts.agg(F.sum("count"), count("*"), end_count).first()
    )
    table = counts.dropna().where(col("count") > total_tokens / max_common).toArrow()
    common_words = pd.Index(table["word"].to_numpy())
    log_counts = np.log10(np.append(table["count"].to_numpy(), 0) + 1)

    def score_common_words(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"]).hashes
        common_idx = common_words.get_indexer(words.values.view(np.int64))
        rare_words = words.where(common_idx < 0)
        return {
            **{name: chunk[name] for name in KEY},
            "n_tokens": words.lengths + 1,
            "n_common": words.lengths - rare_words.lengths + (end_count > 0),
            "common_logs": RaggedArray(log_counts[common_idx], words.bounds).sums()
            + math.log10(end_count + 1),
            "rare": pa.ListArray.from_arrays(
                rare_words.bounds, rare_words.values.view(np.int64)
            ),
        }

    schema = f"{key_schema(docs)}, n_tokens long, n_common long, common_logs double, rare array<long>"
    partial_scores = checkpoint(
        map_texts(docs.select(*KEY, "text"), score_common_words, schema)
    )
    rare_df = partial_scores.select(*KEY, explode("rare").alias("word")).join(
        counts, "word"
    )
    rare_df = rare_df.groupBy(*KEY).agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_logs")
    )
    agg_exprs = F.max("common_logs").alias("logs"), count("*").alias("rows")
    deduplicated_df = partial_scores.groupBy(*KEY, "n_tokens", "n_common").agg(
        *agg_exprs
    )
    log_count_sum = col("logs") + zeroifnull("rare_logs") / col("rows")
    return null_safe_join(deduplicated_df, rare_df, KEY, "left").select(
        *KEY,
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare") / col("rows"))
        .cast("long")
        .alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum - col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
