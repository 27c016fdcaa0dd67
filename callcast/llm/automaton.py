"""A generalised suffix automaton (Blumer et al., 1985) that recognises every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """An index over sequences of non-negative integers, concatenated with a unique separator after each.

    A state represents the substrings that share the same end positions (its endpos set). ``ends[state]`` lists them
    as (sequence index, exclusive end position) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves = [{}]
        self.links = [-1]
        self.longest = [0]
        self.ends = [[]]
        last = 0
        for seq_idx, sequence in enumerate(sequences):
            for position, token in enumerate(sequence, 1):
                last = self._extend(last, token)
                self.ends[last].append((seq_idx, position))
            last = self._extend(last, -2 - seq_idx)
        for state in sorted(
            range(1, len(self.links)), key=self.longest.__getitem__, reverse=True
        ):
            self.ends[self.links[state]] += self.ends[state]

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        self.ends.append([])
        return len(self.links) - 1

    def _extend(self, state: int, token: int) -> int:
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            target = self.links[new_state] = self.moves[state][token]
            if self.longest[target] > self.longest[state] + 1:
                clone = self._add_state(
                    dict(self.moves[target]),
                    self.links[target],
                    self.longest[state] + 1,
                )
                self.links[target] = self.links[new_state] = clone
                while state >= 0 and self.moves[state][token] == target:
                    self.moves[state][token] = clone
                    state = self.links[state]
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return the state and length of the longest indexed substring ending at each token. -1 never matches."""
        transitions = self.moves
        suffix_links = self.links
        max_lengths = self.longest
        states, lengths, state, length = [], [], 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            states.append(state)
            lengths.append(length)
        return states, lengths
