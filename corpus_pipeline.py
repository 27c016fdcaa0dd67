"""Build a training mixture from raw documents: toxicity filtering, deduplication, decontamination and sampling.

Each stage reads the previous stage's full output from Parquet, so executor loss recomputes only part of one stage.
Stages ignore and drop columns outside the ``documents`` schema, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from callcast.llm import toxicity
from callcast.llm.decontamination import drop_contaminated
from callcast.llm.jaccard import drop_near_duplicates
from callcast.llm.lines import remove_repeated_lines
from callcast.llm.mixing import sample_mixture
from callcast.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    TRAINING_MIXTURE,
    train_domain_classifier,
    train_toxicity_model,
    read_columns,
)
from callcast.runtime import scratch_folder, repartition_if_small

COLUMNS = list(DOCUMENTS.required)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.7 or higher.

    The model is trained on the labelled documents in ``sf_dir``. Scores depend only on the text: null and empty
    texts are kept, and duplicate rows are either all kept or all dropped.
    """
    model = train_toxicity_model(
        repartition_if_small(read_columns(spark, sf_dir, DOCUMENTS)),
        read_columns(spark, sf_dir, LABELS),
    )
    return repartition_if_small(docs.select(COLUMNS)).where(
        model.score("text") < toxicity.THRESHOLD
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans that occurred earlier, and drop documents that become blank as a result.

    Recomputes ``n_chars`` for shortened texts. All other rows are unchanged, including null, empty and duplicate ones.
    """
    df = remove_repeated_lines(docs.select(COLUMNS))
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        df.where(is_unchanged | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates. Null IDs sort last.

    Null and empty texts are not clustered and are kept. Identical rows are deduplicated.
    """
    return drop_near_duplicates(repartition_if_small(docs.select(COLUMNS)))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim, truncated or lightly edited benchmark item.

    Candidate passages are found by SimHash within a Hamming distance of 10, then verified exactly. Null and empty
    texts and uncontaminated duplicate rows are kept.
    """
    return drop_contaminated(
        repartition_if_small(docs.select(COLUMNS)),
        read_columns(spark, sf_dir, BENCHMARK),
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero or more times for the training mixture, adding ``domain``, ``rate`` and ``copy``.

    The domain classifier is trained on the labelled documents in ``sf_dir``. Null and empty texts are never sampled.
    """
    classifier = train_domain_classifier(
        read_columns(spark, sf_dir, DOCUMENTS), read_columns(spark, sf_dir, LABELS)
    )
    return sample_mixture(docs.select(COLUMNS), classifier, TRAINING_MIXTURE)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, and return the training mixture.

    Each stage writes to ``<out_dir>/<stage name>``. ``out_dir`` defaults to a new directory in shared scratch storage.
    """
    docs = read_columns(spark, sf_dir, DOCUMENTS)
    out_dir = out_dir or scratch_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
