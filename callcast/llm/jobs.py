"""Jobs that run each corpus operator over its full input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    get,
    length,
    octet_length,
    size,
    sort_array,
    zeroifnull,
)

from callcast.llm import toxicity
from callcast.llm.decontamination import find_leaks
from callcast.llm.embeddings import group_by_cosine
from callcast.llm.extraction import main_text
from callcast.llm.jaccard import group_by_jaccard
from callcast.llm.language_id import fit_language_identifier
from callcast.llm.language_model import BpeTokenizer, fit_language_model, store_encoded
from callcast.llm.licence_texts import BASE_PHRASES
from callcast.llm.licences import LicenceScanner
from callcast.llm.lines import remove_repeated_lines
from callcast.llm.mixing import plan_mixture
from callcast.llm.rows import KEY, to_keyed_rows
from callcast.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    MAX_DOMAIN_EXAMPLES,
    PAGES,
    TRAINING_MIXTURE,
    train_domain_classifier,
    train_toxicity_model,
    read_columns,
)
from callcast.llm.unigrams import count_words, unigram_scores
from callcast.operators.joins import null_safe_join
from callcast.runtime import repartition_if_small
from callcast.sources.tables import read_table


def _is_held_out(id_col: str, num_folds: int, fold: int) -> Column:
    """Flag rows where the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are never held out."""
    return (
        (crc32(col(id_col).cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a self-attention model and a unigram baseline.

    Both are trained on the 6/7 of documents that are not ``held_out``. ``score`` and ``base_score`` are their log10
    probabilities of the lowercased words plus the end-of-text token. ``n_tokens`` counts those tokens, ``n_known``
    counts the ones seen in training, and ``train_tokens`` is the total in the training set. ``perplexity`` is the
    self-attention model's per-subword perplexity. ``vocabulary`` is the path to a file of BPE ranks.
    """
    docs = to_keyed_rows(
        repartition_if_small(read_columns(spark, data_dir, DOCUMENTS)), "doc_id", "text"
    )
    docs = docs.select(*KEY, "text", _is_held_out("id", 7, 2))
    tokenizer = BpeTokenizer(vocabulary)
    baseline = unigram_scores(docs, count_words(docs.where("NOT held_out")))
    encoded = store_encoded(docs, tokenizer)
    model = fit_language_model(encoded.where("NOT held_out"), tokenizer)
    n_subwords = (octet_length("subwords") / tokenizer.id_type.itemsize).cast("long")
    scored = encoded.select(
        *KEY,
        "held_out",
        model.score("subwords").alias("score"),
        n_subwords.alias("n_subwords"),
    )
    return null_safe_join(scored, baseline, KEY, "inner").select(
        col("id").alias("doc_id"),
        *(
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_subwords",
        ),
        F.pow(10.0, -col("score") / col("n_subwords")).alias("perplexity"),
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, window: int = 3
) -> DataFrame:
    """Remove previously seen runs of ``window`` lines from each document, and report what was removed."""
    return remove_repeated_lines(
        read_columns(spark, data_dir, DOCUMENTS).select("doc_id", "text"), window=window
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarise the three base phrases' matches and start
    offsets. ``labels`` covers all ``findings``, and ``score`` is their maximum coverage, or 0 if there are none.
    """

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    docs = repartition_if_small(read_columns(spark, data_dir, DOCUMENTS))
    scans = docs.select("doc_id", LicenceScanner().scan("text").alias("scan")).select(
        "doc_id", "scan.*"
    )
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    return scans.select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["first_word"]).alias("first_word"),
        array_max(base_findings["first_word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(col("findings")).alias("labels"),
        zeroifnull(array_max("findings.coverage")).alias("score"),
        "findings",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and the best match's location."""
    docs = repartition_if_small(read_columns(spark, data_dir, DOCUMENTS))
    best_match = get("leaks", 0)
    return find_leaks(docs, read_columns(spark, data_dir, BENCHMARK)).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        zeroifnull(best_match["similarity"]).alias("similarity"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "first_word", "last_word")
        ),
    )


def mixture_rates(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_DOMAIN_EXAMPLES
) -> DataFrame:
    """Compute per-document sampling rates that give each domain its target token share across all sources.

    There is one domain per language for high-quality text, plus one for low-quality text. The domain classifier is
    trained on at most ``max_examples`` documents from ``labels``.
    """
    docs = read_columns(spark, data_dir, DOCUMENTS)
    classifier = train_domain_classifier(
        docs, read_columns(spark, data_dir, LABELS), max_examples
    )
    return plan_mixture(
        docs.select("doc_id", "source", "text"), classifier, TRAINING_MIXTURE
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Group same-label vectors with cosine similarity >= ``threshold``, marking the first in each group as kept."""
    return group_by_cosine(
        read_table(spark, data_dir, EMBEDDINGS), within="label", threshold=threshold
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Group documents with shingle Jaccard similarity >= ``threshold``, marking the first in each group as kept."""
    docs = repartition_if_small(read_columns(spark, data_dir, DOCUMENTS))
    return group_by_jaccard(docs, threshold=threshold, shingle_words=shingle_words)


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = toxicity.MAX_EXAMPLES
) -> DataFrame:
    """Predict each document's probability of being toxic, and flag scores of 0.7 or higher.

    The model is trained on at most ``max_examples`` labelled documents, excluding the third that is ``held_out``.
    """
    docs = repartition_if_small(read_columns(spark, data_dir, DOCUMENTS))
    held_out = _is_held_out("doc_id", 3, 1)
    model = train_toxicity_model(
        docs, read_columns(spark, data_dir, LABELS).where(~held_out), max_examples
    )
    scored = docs.select("doc_id", held_out, model.score("text").alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and count its characters."""
    pages = repartition_if_small(read_columns(spark, data_dir, PAGES)).select(
        "page_id", "url", main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def predicted_languages(
    spark: SparkSession, data_dir: str, max_examples: int = 5_000
) -> DataFrame:
    """Predict each document's language, with its probability.

    The model is trained on the 2/3 of documents that are not ``held_out``. N-gram frequencies use the full training
    set, and the weights are fitted on at most ``max_examples`` documents.
    """
    docs = repartition_if_small(read_columns(spark, data_dir, DOCUMENTS))
    held_out = _is_held_out("doc_id", 3, 1)
    model = fit_language_identifier(docs.where(~held_out), max_examples=max_examples)
    predictions = docs.select("doc_id", held_out, model.predict("text").alias("best"))
    return predictions.select(
        "doc_id", "held_out", col("best.language").alias("lang_pred"), "best.score"
    )
