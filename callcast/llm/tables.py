"""Corpus table specs and helpers for training models on their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from callcast.llm import toxicity
from callcast.llm.mixing import DomainClassifier, MixtureConfig, fit_domain_classifier
from callcast.llm.rows import sample_labelled_docs
from callcast.sources.schemas import TableSpec
from callcast.sources.tables import read_table

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})
# Vectors are stored in the ``embedding`` column as arrays of floats or doubles.
EMBEDDINGS = TableSpec("embeddings", {"vec_id": "bigint", "label": "int"})

LOW_QUALITY = "low_quality"
# English gets three times the tokens of any other language, and low-quality text is heavily downweighted.
TRAINING_MIXTURE = MixtureConfig({"en": 3.0, LOW_QUALITY: 0.25}, other_weight=1.0)
MAX_DOMAIN_EXAMPLES = 30_000


def read_columns(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table, selecting only the columns declared in ``spec``."""
    return read_table(spark, data_dir, spec).select(*spec.required)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = toxicity.MAX_EXAMPLES
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on at most ``max_examples`` documents labelled as toxic or non-toxic."""
    examples = sample_labelled_docs(
        docs, labels.where("toxic IN (0, 1)"), "toxic", max_examples
    )
    return toxicity.fit_toxicity(examples, max_examples=max_examples)


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_DOMAIN_EXAMPLES
) -> DomainClassifier:
    """Fit the domain classifier on at most ``max_examples`` documents that have a quality label.

    High-quality documents use their language as the domain; all others use ``LOW_QUALITY``.
    """
    examples = sample_labelled_docs(
        docs, labels.where("quality IN (0, 1)"), "quality", max_examples
    )
    domain = when(col("label") == 1, col("lang")).otherwise(LOW_QUALITY)
    return fit_domain_classifier(
        examples.select("text", domain.alias("domain")), "domain"
    )
