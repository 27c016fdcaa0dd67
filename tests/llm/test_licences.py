import random

import pytest
from hypothesis import given, settings, strategies

from callcast.llm import jobs, jobs_sql
from callcast.llm.automaton import SuffixAutomaton
from callcast.llm.licence_texts import NOTICES
from callcast.llm.licences import LicenceScanner
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents_df,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, run_sql

TOKENS = strategies.lists(strategies.integers(0, 2), max_size=12)


def collect_scan_results(docs_df, scanner):
    return [
        row.scan
        for row in docs_df.select("doc_id", scanner.scan("text").alias("scan"))
        .sort("doc_id")
        .collect()
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(strategies.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_equal_brute_force(templates, stream):
    def find_match_ends(pattern):
        candidates = (
            (n, stop)
            for n, template in enumerate(templates)
            for stop in range(len(pattern), len(template) + 1)
        )
        return [
            (n, stop)
            for n, stop in candidates
            if templates[n][stop - len(pattern) : stop] == pattern
        ]

    automaton = SuffixAutomaton(templates)
    for stop, (state, length) in enumerate(
        zip(*automaton.matching_statistics(stream), strict=True), 1
    ):
        assert length == max(
            (
                size
                for size in range(1, stop + 1)
                if find_match_ends(stream[stop - size : stop])
            ),
            default=0,
        )
        assert not length or sorted(automaton.ends[state]) == find_match_ends(
            stream[stop - length : stop]
        )


def test_distinguishes_similar_notices(spark):
    results = collect_scan_results(
        make_documents_df(spark, NOTICES.values()), LicenceScanner(phrases={})
    )
    assert [[(f.label, f.coverage) for f in scan.findings] for scan in results] == [
        [(label, 1)] for label in NOTICES
    ]


def test_computes_spans_and_coverage_against_full_licence(spark):
    prefix = " ".join(NOTICES["mit"].split()[:40])
    disclaimer = (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
        "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN "
        "AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
        "OR OTHER DEALINGS IN THE SOFTWARE."
    )
    full_text = f"{NOTICES['mit'].removesuffix(disclaimer)} {disclaimer}"
    # This synthetic variant ends with the same wording as the Unlicense.
    variant = full_text.replace(" OR COPYRIGHT HOLDERS", "")
    results = collect_scan_results(
        make_documents_df(spark, [full_text, prefix, disclaimer, variant]),
        LicenceScanner(),
    )
    for scan in results:
        assert scan.findings == [
            (0, scan.n_words - 1, "mit", None, scan.n_words / results[0].n_words)
        ]


def test_detects_consecutive_notices_by_full_text_or_prefix(spark):
    prefixes = [" ".join(notice.split()[:25]) for notice in NOTICES.values()]
    results = collect_scan_results(
        make_documents_df(
            spark, [" ".join(NOTICES.values()), (" gap " * 13).join(prefixes)]
        ),
        LicenceScanner({}),
    )
    assert [(f.label, f.coverage) for f in results[0].findings] == [
        (label, 1) for label in NOTICES
    ]
    assert [f.label for f in results[1].findings] == list(NOTICES)


def test_chains_matches_across_edits_but_not_reordering_or_large_gaps(spark):
    notice = generate_text(1, 40)
    prefix = " ".join(notice.split()[:20])
    suffix = " ".join(notice.split()[20:])
    texts = [
        f"a b {replace_words(notice, 10, 30)} c {notice}",
        f"{suffix} {prefix}",
        f"{prefix} {'gap ' * 13} {suffix}",
    ]
    texts += [prefix, suffix]
    results = collect_scan_results(
        make_documents_df(spark, texts), LicenceScanner({}, {"own": notice})
    )
    assert results[0].findings == [
        (2, 41, "own", None, pytest.approx(0.95)),
        (43, 82, "own", None, 1),
    ]
    assert not any(scan.findings for scan in results[1:])


def test_scans_edge_case_texts_without_truncation(spark, odd_documents):
    results = collect_scan_results(odd_documents.where("doc_id < 6"), LicenceScanner())
    assert [tuple(scan) for scan in results] == [
        (0, []),
        (0, []),
        (0, []),
        (180_000, []),
        (1, []),
    ]
    [long_text_scan] = collect_scan_results(
        make_documents_df(spark, [f"{LONG_TEXT} CC BY-NC"]), LicenceScanner()
    )
    assert [(f.first_word, f.label) for f in long_text_scan.findings] == [
        (180_000, "cc-by"),
        (180_000, "cc-by-nc"),
    ]


def test_base_phrase_findings_match_reference_sql(spark, small_data, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-by",
        "all rights",
        "Reserved.",
        "general_public",
        "license",
        "nc",
        "é",
    ]
    texts = [
        None,
        "",
        *(" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)),
        *NOTICES.values(),
    ]
    for data_dir in (
        small_data,
        write_corpus(tmp_path, [(n, text, "en") for n, text in enumerate(texts)]),
    ):
        actual = jobs.licence_findings(spark, data_dir).toArrow()
        expected = run_sql(jobs_sql.BASE_LICENCE_PHRASES, data_dir)
        assert_same_rows(actual.select(expected.column_names), expected)
        for row in actual.to_pylist():
            assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
            assert row["score"] == bool(row["labels"])
