"""Detect licences in text with a word-level suffix automaton.

A single pass finds the longest template substring ending at each word. A *phrase* must match in full. A *notice*
may have been edited, so its long matches are chained in order across short gaps, and it is reported when a chain
covers enough of the template. Notices share much of their wording, so words in long matches are rematched against
each notice separately. For all other words, the cost is independent of the templates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from callcast.llm.arrays import concat_ranges
from callcast.llm.automaton import SuffixAutomaton
from callcast.llm.licence_texts import NOTICES, PHRASES, QUOTE_WORDS
from callcast.llm.text import Words, alphanumeric, text_column

_FINDING_DDL = (
    "first_word: long, last_word: long, label: string, phrase: string, coverage: double"
)


class Finding(NamedTuple):
    first_word: int
    last_word: int
    label: str
    phrase: str | None
    coverage: float


class _MatchChain(NamedTuple):
    covered: int
    first_word: int
    last_word: int
    template_stop: int


class LicenceScanner:
    """Detects licence ``phrases`` (phrase to label) and ``notices`` (label to template text).

    A notice is detected when runs of at least ``min_run`` matching words, at most ``max_gap`` words apart in the
    text, cover ``min_coverage`` of the template or reach the ``quote_words`` threshold for its label. When notices
    overlap, the one with the most matched words is reported, with ties broken by the shortest template.
    """

    def __init__(
        self,
        phrases: Mapping[str, str] = PHRASES,
        notices: Mapping[str, str] = NOTICES,
        min_run: int = 4,
        max_gap: int = 12,
        min_coverage: float = 0.6,
        quote_words: Mapping[str, int] = QUOTE_WORDS,
    ):
        self.min_run = min_run
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.phrases = list(phrases)
        self.labels = [*phrases.values(), *notices]
        words = Words.of(
            pa.array([*phrases, *notices.values()], pa.string()), alphanumeric
        ).hashes
        vocabulary, tokens = np.unique(words.values, return_inverse=True)
        self.vocabulary = pd.Index(vocabulary)
        self.sizes = words.lengths.tolist()
        templates = [
            template.tolist() for template in np.split(tokens, words.bounds[1:-1])
        ]
        self.automaton = SuffixAutomaton(templates)
        self.quote_words = quote_words
        self.by_notice = {
            i: SuffixAutomaton([templates[i]])
            for i in range(len(phrases), len(self.labels))
        }
        self.shortest = min([min_run, *self.sizes[: len(phrases)]])

        # Index the phrases that are suffixes of each state's longest substring, including those of its suffix link.
        links = self.automaton.links
        longest = self.automaton.longest
        self.phrases_at = [[] for _ in links]
        for state in sorted(range(1, len(links)), key=longest.__getitem__):
            self.phrases_at[state] = self.phrases_at[links[state]] + [
                template_id
                for template_id, stop in self.automaton.ends[state]
                if template_id < len(phrases)
                and longest[links[state]]
                < stop
                == self.sizes[template_id]
                <= longest[state]
            ]

    def _match(
        self, automaton: SuffixAutomaton, tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return scanned positions, states, match lengths and a mask of maximal matches of at least ``min_run``."""
        positions = np.flatnonzero((tokens >= 0) | (np.roll(tokens, 1) >= 0))
        states, lengths = (
            np.array(values, int)
            for values in automaton.matching_statistics(tokens[positions].tolist())
        )
        return (
            positions,
            states,
            lengths,
            lengths >= np.maximum(np.roll(lengths, -1), self.min_run),
        )

    def _chains(
        self, automaton: SuffixAutomaton, tokens: np.ndarray
    ) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each maximal match between one notice and one text."""
        *match_stats, maximal_mask = self._match(automaton, tokens)
        chains = []
        for last_word, state, length in np.column_stack(match_stats)[
            maximal_mask
        ].tolist():
            chains = [
                chain
                for chain in chains
                if last_word - length - chain.last_word <= self.max_gap
            ]
            for _, stop in automaton.ends[state]:
                best = _MatchChain(length, last_word - length + 1, last_word, stop)
                for chain in chains:
                    gain = min(
                        length, stop - chain.template_stop, last_word - chain.last_word
                    )
                    if gain > 0:
                        best = max(
                            best,
                            _MatchChain(
                                chain.covered + gain, chain.first_word, last_word, stop
                            ),
                        )
                chains.append(best)
                yield best

    def _notices(
        self, tokens: np.ndarray, runs: Iterable[tuple[int, int]]
    ) -> Iterator[Finding]:
        """Yield non-overlapping notices found in one text's matched runs, given as (first word, length) pairs."""
        positions = concat_ranges(*np.array(runs).T)
        masked_tokens = np.full(len(tokens), -1)
        candidates = []
        masked_tokens[positions] = tokens[positions]
        for template_id, automaton in self.by_notice.items():
            label = self.labels[template_id]
            size = self.sizes[template_id]
            for n_matched, first_word, last_word, _ in self._chains(
                automaton, masked_tokens
            ):
                if (
                    n_matched / size >= self.min_coverage
                    or n_matched >= self.quote_words.get(label, np.inf)
                ):
                    candidates.append(
                        (
                            -n_matched,
                            size,
                            Finding(
                                first_word, last_word, label, None, n_matched / size
                            ),
                        )
                    )
        reported_mask = np.zeros(len(tokens), bool)
        for *_, finding in sorted(candidates):
            if not (
                span := reported_mask[finding.first_word : finding.last_word + 1]
            ).any():
                span[:] = True
                yield finding

    def _scan(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, alphanumeric).hashes
        # The sentinel -1 never matches. It separates texts and also represents each run of out-of-vocabulary words.
        tokens = np.insert(
            self.vocabulary.get_indexer(words.values), words.bounds[1:], -1
        )
        starts = words.bounds + np.arange(len(words.bounds))
        positions, states, lengths, maximal_mask = self._match(self.automaton, tokens)

        hits = np.flatnonzero(lengths >= self.shortest)
        text_ids = np.searchsorted(starts, positions[hits], "right") - 1
        matches = np.column_stack(
            [
                text_ids,
                positions[hits] - starts[text_ids],
                states[hits],
                lengths[hits],
                maximal_mask[hits],
            ]
        )
        findings = [[] for _ in range(len(texts))]
        runs_by_text = defaultdict(list)
        for text_id, last_word, state, length, is_maximal in matches.tolist():
            for phrase_id in self.phrases_at[state]:
                if (size := self.sizes[phrase_id]) <= length:
                    finding = Finding(
                        last_word - size + 1,
                        last_word,
                        self.labels[phrase_id],
                        self.phrases[phrase_id],
                        1.0,
                    )
                    findings[text_id].append(finding)
            if is_maximal:
                runs_by_text[text_id].append((last_word - length + 1, length))
        for text_id, runs in runs_by_text.items():
            findings[text_id] += self._notices(
                tokens[starts[text_id] : starts[text_id + 1]], runs
            )

        field_types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
        sorted_findings = [
            sorted(text_findings, key=lambda finding: finding[:3])
            for text_findings in findings
        ]
        findings_array = pa.array(
            sorted_findings,
            pa.list_(pa.struct(zip(Finding._fields, field_types, strict=True))),
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.lengths), findings_array], ["n_words", "findings"]
        )

    def scan(self, text: Column | str) -> Column:
        """Scan each text in full and return a struct of ``n_words`` and sorted ``findings``. Requires no shuffle.

        Words are runs of letters, digits and non-ASCII characters, ASCII-lowercased and indexed from 0. Each finding
        holds ``first_word``, ``last_word``, ``label``, ``phrase`` (null for a notice) and ``coverage``, the fraction
        of the template matched. Every phrase occurrence is reported, including nested ones. A null or empty text
        has no words and no findings.
        """
        return text_column(
            self._scan,
            text,
            f"struct<n_words: long, findings: array<struct<{_FINDING_DDL}>>>",
        )
