"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from callcast.runtime import create_small_dataframe

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "id digest row item label score Rate lines n_lines kept domain copies key number subwords firsts".split()


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "ve", "pol", "ni", "dar"),
):
    """Generate random pseudo-words. Texts with different seeds have almost no word n-gram overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def generate_toxic_text(seed, n_words=60):
    """Generate synthetic text with four made-up insults inserted at random positions."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(4):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["grobnik", "grobnak", "zuxwad", "fribbet"]),
        )
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(line, 20) for line in range(10_000, 19_000))
# Null and duplicate IDs, duplicate rows, and texts that are null, empty, blank, one huge word or longer than a chunk.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\n\r\n"),
    (4, LONG_TEXT),
    (5, "x" * 100_000),
    (6, generate_text(6, 40)),
    (6, generate_text(6, 40)),
    (6, generate_text(7, 40)),
    (None, generate_text(8, 40)),
    (None, None),
    (9, "\x00 İstanbul ẞ 漢字 🙂 <|endoftext|>"),
]


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, or from plain texts with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(output_dir, docs=(), labels=(), benchmark=(), pages=(), embeddings=()):
    """Write the corpus tables as Parquet. Documents are (doc_id, text, lang); labels are (doc_id, quality, toxic)."""
    int64 = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    docs = [(*doc, doc[2] and "web", doc[1] and len(doc[1]) or None) for doc in docs]
    tables = {
        "documents": (
            docs,
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "labels": (labels, {"doc_id": int64, "quality": int32, "toxic": int32}),
        "benchmark": (benchmark, {"item_id": int64, "text": string}),
        "pages": (pages, {"page_id": int64, "url": string, "html": string}),
        "embeddings": (
            embeddings,
            {"vec_id": int64, "embedding": pa.list_(pa.float32()), "label": int32},
        ),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
        )
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)
