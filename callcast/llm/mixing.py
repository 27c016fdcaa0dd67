"""Resample a corpus to target domain weights using soft domain assignments.

A source rarely contains one kind of text, so its name is a poor proxy for domain. A naive Bayes classifier, trained
on a labelled table, gives each document a posterior over the domains, and its tokens count towards each domain in
that proportion. Projected gradient descent then fits a sampling rate (the expected number of copies) per document so
that each domain's expected token count meets its target.

Everything runs as column expressions and aggregations. Only a few sums per domain are collected to the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    split,
    sqrt,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from callcast.llm.rows import KEY, to_keyed_rows, uniform, unpack_rows
from callcast.operators.joins import null_safe_join
from callcast.runtime import checkpoint

log = logging.getLogger(__name__)

WORD_BUCKETS = 1 << 16
# Interpolation weight of the pooled word distribution in each domain's word distribution.
SMOOTHING = 0.1
STEPS_PER_CHECKPOINT = 16
UNKNOWN_DOMAIN = "unknown"


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and convergence settings.

    ``weights`` are relative, and unlisted domains get ``other_weight``. Domains unknown to the classifier are
    ignored. The mixture has ``size`` times the corpus's token count. Rare domains are oversampled as much as their
    targets require, unless capped by ``max_rate``, which may make a target unreachable. Fitting stops once every
    domain is within ``tolerance`` of its target, as a fraction of total tokens.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    size: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-3
    max_steps: int = 100
    seed: int = 0

    def shares(self, domains: Sequence[str]) -> list[float]:
        weights = [self.weights.get(domain, self.other_weight) for domain in domains]
        if min(weights) < 0 or not sum(weights):
            raise ValueError(
                f"the weights of {list(domains)} must not be negative, nor all zero"
            )
        return [weight / sum(weights) for weight in weights]


def _total(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def _explode_word_buckets(docs: DataFrame, *kept: str) -> DataFrame:
    """Return one row per word with its hash ``bucket`` (null if empty). ``opening`` flags each text's first row."""
    words = docs.select(*kept, posexplode(split("text", r"\s+")).alias("at", "word"))
    bucket = when(col("word") != "", F.hash("word").bitwiseAND(WORD_BUCKETS - 1))
    return words.select(
        *kept, (col("at") == 0).alias("opening"), bucket.alias("bucket")
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes on hashed words. ``likelihoods`` has at most ``WORD_BUCKETS`` rows."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    likelihoods: DataFrame

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return the count of ``rows``, ``n_tokens`` and ``posteriors`` (in domain order) for each document key.

        Words are far from independent, so summing their log-likelihoods would push every posterior to 0 or 1. The
        sum is therefore divided by the square root of the word count.
        """
        words = _explode_word_buckets(docs, *KEY).join(
            broadcast(self.likelihoods), "bucket", "left"
        )
        log_likelihoods = array(
            *(
                zeroifnull(F.sum(f"domain_{index}"))
                for index in range(len(self.domains))
            )
        )
        n_rows = count_if("opening")
        doc_totals = words.groupBy(*KEY).agg(
            n_rows.alias("rows"),
            (count("bucket") / n_rows).cast("long").alias("n_tokens"),
            log_likelihoods.alias("evidence"),
        )
        damping = col("rows") * sqrt(greatest("n_tokens", lit(1)))
        logits = zip_with(
            "evidence",
            lit(list(self.log_priors)),
            lambda total, prior: prior + total / damping,
        )
        return (
            doc_totals.withColumn("logits", logits)
            .withColumn(
                "odds",
                transform("logits", lambda logit: exp(logit - array_max("logits"))),
            )
            .withColumn(
                "all_odds", aggregate("odds", lit(0.0), lambda acc, odds: acc + odds)
            )
            .withColumn(
                "posteriors", transform("odds", lambda odds: odds / col("all_odds"))
            )
            .select(*KEY, "rows", "n_tokens", "posteriors")
        )


def fit_domain_classifier(
    examples: DataFrame, domain_col: str, text_col: str = "text"
) -> DomainClassifier:
    """Fit the classifier from per-domain word counts. Each domain becomes a column, so use a few dozen at most.

    Rows with no domain or no words are ignored. If none remain, every text is classified as ``UNKNOWN_DOMAIN``.
    """
    labelled = examples.select(
        col(domain_col).cast("string").alias("domain"), col(text_col).alias("text")
    )
    words = _explode_word_buckets(
        labelled.dropna().where(col("text").rlike(r"\S")), "domain"
    )
    agg_exprs = count("bucket").alias("words"), count_if("opening").alias("docs")
    counts = checkpoint(words.groupBy("domain", "bucket").agg(*agg_exprs))
    sizes = sorted(
        counts.groupBy("domain").agg(F.sum("words"), F.sum("docs")).collect()
    ) or [(UNKNOWN_DOMAIN, 1, 1)]
    domains, word_counts, doc_counts = zip(*sizes, strict=True)

    def log_likelihood(index: int) -> Column:
        freq = (
            F.sum(when(col("domain") == domains[index], col("words")).otherwise(0))
            / word_counts[index]
        )
        return F.log(
            (1 - SMOOTHING) * freq + SMOOTHING * F.sum("words") / sum(word_counts)
        ).alias(f"domain_{index}")

    likelihoods = (
        counts.where("words > 0")
        .groupBy("bucket")
        .agg(*map(log_likelihood, range(len(domains))))
    )
    return DomainClassifier(
        domains,
        [math.log(n_docs / sum(doc_counts)) for n_docs in doc_counts],
        likelihoods,
    )


def fit_rates(
    members: DataFrame, target_shares: Sequence[float], config: MixtureConfig
) -> DataFrame:
    """Add a sampling ``rate`` to documents that have ``rows``, ``n_tokens`` and ``posteriors`` columns.

    Starting from equal rates, minimises the sum over domains of (expected tokens - target)^2 / corpus tokens. Each
    document's gradient is normalised by its token count, which makes a step size of 1 safe. Each step runs one
    aggregation and then clips the rates to their bounds. If the bounds make a target unreachable, fitting continues
    until the loss stops decreasing and logs a warning.
    """
    posteriors = [col("posteriors")[index] for index in range(len(target_shares))]

    def expected_tokens(docs: DataFrame, rate: Column) -> list[float]:
        weighted = docs.select(
            "posteriors", (rate * col("rows") * col("n_tokens")).alias("tokens")
        )
        return [
            total or 0.0
            for total in weighted.agg(
                *(F.sum(col("tokens") * p) for p in posteriors)
            ).first()
        ]

    def clip_rate(rate: Column) -> Column:
        upper_bound = when(col("n_tokens") > 0, float(config.max_rate)).otherwise(0.0)
        return least(greatest(rate, lit(0.0)), upper_bound)

    corpus_tokens = expected_tokens(members, lit(1.0))
    budget = config.size * sum(corpus_tokens)
    rate, prev_loss = clip_rate(lit(float(config.size))), math.inf
    for step in range(config.max_steps + 1):
        residuals = [
            tokens - share * budget
            for tokens, share in zip(
                expected_tokens(members, rate), target_shares, strict=True
            )
        ]
        if max(map(abs, residuals)) <= config.tolerance * budget:
            break
        grads = [
            residual / max(tokens, 1.0)
            for residual, tokens in zip(residuals, corpus_tokens, strict=True)
        ]
        loss = math.sumprod(residuals, grads)
        if step == config.max_steps or loss > (1 - config.tolerance) * prev_loss:
            log.warning(
                "the mixture misses a target by %.2f%% of its tokens",
                100 * max(map(abs, residuals)) / budget,
            )
            break
        rate, prev_loss = (
            clip_rate(
                rate
                - _total(p * grad for p, grad in zip(posteriors, grads, strict=True))
            ),
            loss,
        )
        if (step + 1) % STEPS_PER_CHECKPOINT == 0:
            members, rate = checkpoint(members.withColumn("rate", rate)), col("rate")
    return members.withColumn("rate", rate)


def _build_plan(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    with_rates = fit_rates(
        checkpoint(classifier.posteriors(docs)),
        config.shares(classifier.domains),
        config,
    )
    domains = lit(list(classifier.domains))
    return with_rates.withColumns(
        {
            "domain": element_at(
                domains,
                array_position("posteriors", array_max("posteriors")).cast("int"),
            ),
            "posteriors": map_from_arrays(domains, "posteriors"),
            "copies": floor(col("rate") + uniform(config.seed, *KEY)),
        }
    )


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the text and add ``n_tokens``, ``posteriors``, the most likely ``domain``, ``rate`` and ``copies``.

    Tokens are split on ASCII whitespace. ``copies`` is the rate after unbiased stochastic rounding, using a seeded
    hash of the id and text. Null or blank texts get the priors as their posteriors and a rate of 0. Ties between
    domains go to the first by name. Duplicate rows are each counted and get the same result.
    """
    rows = to_keyed_rows(docs, id_col, text_col)
    without_text = rows.select(*KEY, col("row").dropFields(text_col).alias("row"))
    planned = null_safe_join(
        without_text, _build_plan(rows, classifier, config), KEY, "inner"
    )
    return unpack_rows(
        planned,
        {
            name: col(name)
            for name in ("n_tokens", "posteriors", "domain", "rate", "copies")
        },
    )


def sample_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Resample the corpus according to ``plan_mixture``, adding ``domain``, ``rate`` and a 1-based ``copy`` index."""
    rows = to_keyed_rows(docs, id_col, text_col)
    plan = (
        _build_plan(rows, classifier, config)
        .where("copies > 0")
        .select(*KEY, "domain", "rate", "copies")
    )
    sampled = null_safe_join(rows.drop("text"), plan, KEY, "inner")
    sampled = sampled.withColumn("copy", explode(sequence(lit(1), "copies")))
    return unpack_rows(
        sampled, {name: col(name) for name in ("domain", "rate", "copy")}
    )
