import numpy as np
import pytest

from callcast.llm import jobs, mixing
from callcast.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    fit_domain_classifier,
    fit_rates,
    plan_mixture,
)
from callcast.runtime import create_small_dataframe
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import measured, collect_sorted_rows

CODE_TOKENS = ("if", "()", "x", "==", "{}")


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [("prose", generate_text(seed, 200)) for seed in range(30)] + [
        ("code", generate_text(n, 200, CODE_TOKENS)) for n in range(10)
    ]
    examples += [(None, "no domain"), ("no text", None), ("no word", " ")]
    return fit_domain_classifier(
        create_small_dataframe(spark, examples, "kind string, text string"), "kind"
    )


def test_mixed_domain_text_gets_soft_assignment(spark, classifier):
    docs_df = make_documents_df(
        spark,
        [
            generate_text(1, 50),
            generate_text(1, 50, CODE_TOKENS),
            f"{generate_text(1, 3)} {generate_text(1, 4, CODE_TOKENS)}",
        ],
    )
    plan_df = plan_mixture(docs_df, classifier, MixtureConfig(max_steps=0))
    code_probs = [row.posteriors["code"] for row in plan_df.sort("doc_id").collect()]
    assert (
        classifier.domains == ("code", "prose")
        and code_probs[0] < 0.01
        and code_probs[1] > 0.99
        and 0.1 < code_probs[2] < 0.9
    )


@pytest.mark.parametrize("shares", [(0.4, 0.35, 0.25), (0.98, 0.01, 0.01)])
def test_rates_match_reference_projected_gradient_descent(spark, monkeypatch, shares):
    monkeypatch.setattr(mixing, "STEPS_PER_CHECKPOINT", 4)
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.6, 0.3, 0.1], 200)
    token_counts = rng.integers(1, 500, 200)
    rows = [(n, 1, int(token_counts[n]), posteriors[n].tolist()) for n in range(200)]
    posteriors_df = create_small_dataframe(
        spark, rows, "id int, rows long, n_tokens long, posteriors array<double>"
    )
    actual = (
        fit_rates(
            posteriors_df, shares, MixtureConfig(max_rate=2.0, tolerance=0, max_steps=6)
        )
        .sort("id")
        .toPandas()
        .rate
    )

    expected = np.ones(200)
    for _ in range(6):
        residuals = (expected * token_counts) @ posteriors - np.array(
            shares
        ) * token_counts.sum()
        expected = np.clip(
            expected - posteriors @ (residuals / (token_counts @ posteriors)), 0, 2
        )
    assert np.allclose(actual, expected) and (actual.min() == 0 or actual.max() == 2)


def test_upsamples_rare_domain_to_target_share(spark, classifier):
    docs_df = make_documents_df(
        spark,
        [
            generate_text(0, 100, CODE_TOKENS),
            *(generate_text(seed, 100) for seed in range(49)),
            "",
        ],
    )
    plan_rows = (
        plan_mixture(docs_df, classifier, MixtureConfig()).sort("doc_id").collect()
    )
    for domain in classifier.domains:
        assert sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in plan_rows
        ) == pytest.approx(2_500, abs=5)
    assert plan_rows[0].rate == pytest.approx(25, abs=0.1) and plan_rows[-1].rate == 0
    assert (
        sample_mixture(docs_df, classifier, MixtureConfig()).where("doc_id = 0").count()
        == plan_rows[0].copies
    )


def test_job_meets_target_shares_without_python_udfs(spark, medium_data):
    with measured(spark) as metrics:
        rows = jobs.mixture_rates(spark, medium_data).collect()
    assert not [node for node in ("Python", "Arrow", "Pandas") if node in metrics.plans]
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, share in {
        "en": 0.48,
        "de": 0.16,
        "es": 0.16,
        "fr": 0.16,
        "low_quality": 0.04,
    }.items():
        token_shares = (
            np.array([row.n_tokens * row.posteriors[domain] for row in rows])
            / total_tokens
        )
        assert token_shares @ [row.rate for row in rows] == pytest.approx(
            share, abs=0.001
        )
        assert token_shares @ [row.copies for row in rows] == pytest.approx(
            share, abs=0.03
        )
    assert len(rows) == 1_000 and all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows
    )


def test_samples_edge_case_documents_according_to_plan(odd_documents, classifier):
    config = MixtureConfig({"prose": 1, "absent": 5}, other_weight=0, size=2)
    plan_rows = plan_mixture(odd_documents, classifier, config).collect()
    assert len(plan_rows) == 11 and sorted(
        row.n_tokens for row in plan_rows if row.doc_id == 6
    ) == [40, 40, 40]
    empty_docs = [row for row in plan_rows if not row.n_tokens]
    assert [(row.rate, row.posteriors["code"]) for row in empty_docs] == [
        (0, pytest.approx(0.25))
    ] * 4
    sampled_df = sample_mixture(odd_documents, classifier, config)
    expected = [
        (row.doc_id, copy, "extra")
        for row in plan_rows
        for copy in range(1, row.copies + 1)
    ]
    assert sorted(
        collect_sorted_rows(sampled_df, "doc_id", "copy", "digest"), key=str
    ) == sorted(expected, key=str)


def test_samples_uniformly_without_training_examples(spark):
    empty_classifier = fit_domain_classifier(
        create_small_dataframe(spark, [], "kind string, text string"), "kind"
    )
    plan_df = plan_mixture(
        make_documents_df(spark, ["a", "b c"]), empty_classifier, MixtureConfig()
    )
    assert (
        collect_sorted_rows(plan_df, "domain", "rate", "copies")
        == [("unknown", 1.0, 1)] * 2
    )
    with pytest.raises(ValueError, match="weights"):
        plan_mixture(
            make_documents_df(spark, ["a"]),
            empty_classifier,
            MixtureConfig(other_weight=0),
        )
