"""Deduplicate runs of consecutive lines across the corpus.

Each sliding window of lines is hashed. A single aggregation finds the first occurrence of each hash, and all other
windows are duplicates. The hash is never a join key, so skew needs no special handling: partial aggregation reduces
even a window shared by a third of the corpus to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from callcast.llm.rows import KEY, to_keyed_rows, unpack_rows
from callcast.operators.joins import null_safe_join


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r"))


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _first_seen_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return, per document, the indices of the windows that are first occurrences in the corpus."""
    lines = array_remove(transform(split("text", "\n"), _trim_whitespace), "")
    hashed_df = docs.select(
        *KEY, transform(lines, lambda line: xxhash64(line)).alias("lines")
    )
    windows = transform(
        _index_range(size("lines") - window + 1),
        lambda i: F.slice("lines", i + 1, window),
    )
    windows_df = hashed_df.select(*KEY, posexplode(windows).alias("at", "run"))
    sort_key = struct(col("id").isNull().alias("unnamed"), *KEY, "at")
    # Two hashes give 96 bits, enough to make collisions unlikely across a trillion windows.
    first_seen_df = windows_df.groupBy(xxhash64("run"), F.hash("run")).agg(
        F.min(sort_key).alias("place")
    )
    return (
        first_seen_df.select("place.*")
        .groupBy(*KEY)
        .agg(collect_list("at").alias("firsts"))
    )


def _merge_spans(line_numbers: Column) -> Column:
    """Merge consecutive line numbers in a sorted array into inclusive spans."""
    starts = F.filter(
        line_numbers, lambda number, i: ~get(line_numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        line_numbers, lambda number, i: ~get(line_numbers, i + 1).eqNullSafe(number + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("first_line"), end.alias("last_line")),
    )


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 3
) -> DataFrame:
    """Remove the lines covered by any window of ``window`` lines that duplicates an earlier window.

    Occurrences are ordered by document id, then by position within the document. Null ids sort last, and texts
    that share an id are ordered by digest. Comparison ignores leading and trailing whitespace. Blank lines do not
    count towards a window and are removed only if they fall inside a duplicate one.

    Returns every input row with its original columns, the deduplicated text, ``n_lines``, ``n_removed_lines`` and
    ``removed_spans``, which holds the zero-based first and last line of each removed span. Null and empty texts
    are preserved and have zero lines. Texts with fewer than ``window`` lines are unchanged. Rows with the same id
    and text are treated as one document and are not deduplicated against each other.
    """
    keyed_df = to_keyed_rows(docs, id_col, text_col)
    text = col("row")[text_col]
    lines = col("lines")
    nonblank_idx = col("filled")
    removed_idx = col("covered")
    duplicates = array_except(
        _index_range(size(nonblank_idx) - window + 1), coalesce("firsts", array())
    )
    line_ranges = transform(
        duplicates,
        lambda i: sequence(get(nonblank_idx, i), get(nonblank_idx, i + window - 1)),
    )
    annotated_df = (
        null_safe_join(
            keyed_df.drop("text"), _first_seen_windows(keyed_df, window), KEY, "left"
        )
        .withColumn("lines", when(text != "", split(text, "\n")).otherwise(array()))
        .withColumn(
            "filled",
            array_compact(
                transform(lines, lambda line, i: when(_trim_whitespace(line) != "", i))
            ),
        )
        .withColumn("covered", sort_array(array_distinct(flatten(line_ranges))))
    )
    retained_lines = transform(
        array_except(_index_range(size(lines)), removed_idx), lambda i: get(lines, i)
    )
    output_cols = {
        text_col: when(
            size(removed_idx) > 0, array_join(retained_lines, "\n")
        ).otherwise(text),
        "n_lines": size(lines).cast("long"),
        "n_removed_lines": size(removed_idx).cast("long"),
        "removed_spans": _merge_spans(removed_idx),
    }
    # The explode blocks predicate pushdown. A pushed-down filter would split the text again for every line.
    result = explode(
        array(struct(*(value.alias(name) for name, value in output_cols.items())))
    )
    return unpack_rows(
        annotated_df.select("row", result.alias("cut")),
        {name: col("cut")[name] for name in output_cols},
    )
