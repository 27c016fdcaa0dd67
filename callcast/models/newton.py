"""Newton's method for logistic regression: per-task likelihood sums and the update computed from their total.

A categorical predictor's levels are mutually exclusive, so their block of the information matrix is diagonal. The
highest-cardinality predictor's levels (the *wide* terms) follow all other (*narrow*) terms and are eliminated with a
Schur complement rather than inverted. Time and memory therefore scale linearly with their number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_STEPS = 25

# The solver converges when the next step would lower the deviance by less than this much per row.
DEFAULT_TOLERANCE = 1e-10

# Finite substitute for the infinite coefficient of a 0/1 term that occurs in one class only (separation).
SEPARATED_LOG_ODDS = 20.0

_COLLINEARITY_TOLERANCE = 1e-11


class RowBatch(NamedTuple):
    """Training rows: ``numbers`` is (numeric terms, rows); ``levels`` has each row's term index per categorical."""

    numbers: np.ndarray
    levels: np.ndarray
    label: np.ndarray


@dataclass(frozen=True)
class Sums:
    """Statistics summed over rows: the deviance, gradient, and the information matrix's diagonal and narrow rows."""

    terms: int
    values: np.ndarray

    @classmethod
    def zeros(cls, terms: int, num_narrow: int) -> Sums:
        return cls(terms, np.zeros(1 + (2 + num_narrow) * terms))

    def __add__(self, other: Sums) -> Sums:
        return Sums(self.terms, self.values + other.values)

    @property
    def deviance(self) -> float:
        return float(self.values[0])

    @property
    def gradient(self) -> np.ndarray:
        return self.values[1 : 1 + self.terms]

    @property
    def diagonal(self) -> np.ndarray:
        return self.values[1 + self.terms : 1 + 2 * self.terms]

    @property
    def information(self) -> np.ndarray:
        return self.values[1 + 2 * self.terms :].reshape(-1, self.terms)

    @property
    def totals_at_zero(self) -> np.ndarray:
        """Each term's column sum; the intercept's is the row count. Assumes zero coefficients (row weights of 1/4)."""
        return 4 * self.information[0]

    def over(self, terms: np.ndarray) -> Sums:
        """Return the sums restricted to ``terms``, which must be in ascending order."""
        information = self.information[
            np.ix_(terms[terms < len(self.information)], terms)
        ]
        return Sums(
            len(terms),
            np.hstack(
                [
                    self.deviance,
                    self.gradient[terms],
                    self.diagonal[terms],
                    *information,
                ]
            ),
        )

    def penalised(self, penalties: np.ndarray, coefficients: np.ndarray) -> Sums:
        """Return the sums with the L2 penalty, ``penalties @ coefficients**2``, subtracted from the log-likelihood."""
        gradient = 2 * penalties * coefficients
        information = 2 * penalties * np.eye(*self.information.shape)
        return self + Sums(
            self.terms,
            np.hstack(
                [gradient @ coefficients, -gradient, 2 * penalties, *information]
            ),
        )

    def without_wide_terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the wide block's Schur complement, the narrow terms' slopes on wide terms, and the wide diagonal."""
        num_narrow = len(self.information)
        cross = self.information[:, num_narrow:]
        diagonal = np.maximum(self.diagonal[num_narrow:], 1e-300)
        return (
            self.information[:, :num_narrow] - cross / diagonal @ cross.T,
            cross / diagonal,
            diagonal,
        )


def likelihood_sums(
    rows: RowBatch, terms: np.ndarray, coefficients: np.ndarray, first_wide: int
) -> Sums:
    """Compute the sums for the ascending ``terms`` at ``coefficients``, without one-hot encoding the levels."""
    num_terms = len(terms)
    x = rows.numbers[terms[terms < len(rows.numbers)]]
    sums = Sums.zeros(num_terms, np.count_nonzero(terms < first_wide))
    # Levels that are not among the terms go to an overflow bin, which is discarded.
    term_positions = np.full(max(terms[-1], rows.levels.max(initial=0)) + 1, num_terms)
    term_positions[terms] = np.arange(num_terms)
    levels = term_positions[rows.levels]

    def sum_by_term(weights: np.ndarray) -> np.ndarray:
        totals = sum(
            (
                np.bincount(level, weights, num_terms + 1)[:num_terms]
                for level in levels
            ),
            np.zeros(num_terms),
        )
        totals[: len(x)] = x @ weights
        return totals

    sign = 2.0 * rows.label - 1.0
    margin = sign * (
        coefficients[: len(x)] @ x + np.append(coefficients, 0)[levels].sum(axis=0)
    )
    exp_neg_abs = np.exp(-np.abs(margin))
    weights = exp_neg_abs / (1 + exp_neg_abs) ** 2
    information = sums.information
    sums.values[0] = 2 * (np.log1p(exp_neg_abs) + np.maximum(-margin, 0)).sum()
    sums.gradient[:] = sum_by_term(
        sign * np.where(margin >= 0, exp_neg_abs, 1.0) / (1 + exp_neg_abs)
    )
    information[: len(x)] = [sum_by_term(weights * values) for values in x]
    information[len(x) :, : len(x)] = information[: len(x), len(x) : len(information)].T
    for level in np.minimum(levels[:-1], len(information)):
        for other in levels:
            crosstab = np.bincount(
                level * (num_terms + 1) + other,
                weights,
                (len(information) + 1) * (num_terms + 1),
            )
            information += crosstab.reshape(-1, num_terms + 1)[:-1, :-1]
    sums.diagonal[:] = np.append(
        information.diagonal(), information[0, len(information) :]
    )
    return sums


def varying_terms(sums: Sums) -> np.ndarray:
    """Return a mask of the non-constant terms, i.e. those not collinear with the intercept."""
    intercept_row = sums.information[0]
    return (
        intercept_row[0] * sums.diagonal * (1 - _COLLINEARITY_TOLERANCE)
        > intercept_row**2
    )


def independent_terms(sums: Sums) -> np.ndarray:
    """Return a mask of the terms that are linearly independent of the wide terms and preceding narrow terms."""
    schur = sums.without_wide_terms()[0]
    is_independent = sums.diagonal > 0
    for term in range(len(schur)):
        pivot = schur[0, 0]
        below_pivot = schur[1:, 0]
        schur = schur[1:, 1:]
        is_independent[term] = pivot > _COLLINEARITY_TOLERANCE * sums.diagonal[term]
        if is_independent[term]:
            schur -= np.outer(below_pivot, below_pivot / pivot)
    return is_independent


def _pseudo_inverse(information: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse, using diagonal scaling for stability when terms differ widely in scale."""
    scale = np.sqrt(np.maximum(information.diagonal(), 1e-300))
    scale = np.outer(scale, scale)
    return np.linalg.pinv(information / scale, hermitian=True) / scale


def _newton_step(sums: Sums) -> np.ndarray:
    schur, slopes, diagonal = sums.without_wide_terms()
    narrow_gradient, wide_gradient = np.split(sums.gradient, [len(schur)])
    narrow_step = _pseudo_inverse(schur) @ (narrow_gradient - slopes @ wide_gradient)
    return np.append(narrow_step, wide_gradient / diagonal - narrow_step @ slopes)


class NewtonSolver:
    """Iterative solver for one model's coefficients, taking one step per pass over the data.

    It is initialized with the sums over all design terms at zero coefficients, and keeps the linearly independent
    subset of the ascending ``candidates`` as ``terms``. Later sums must cover ``terms`` only.
    """

    def __init__(
        self,
        sums: Sums,
        candidates: Sequence[int],
        penalties: np.ndarray,
        tolerance: float = DEFAULT_TOLERANCE,
    ):
        totals = sums.totals_at_zero
        candidates = np.array(candidates)
        # Detect 0/1 terms by their sum of squares equalling their sum. Rows add 1/2 to the gradient, signed by class.
        is_separated = (
            (4 * sums.diagonal == totals)
            & (2 * np.abs(sums.gradient) == totals)
            & (penalties == 0)
        )
        sums = sums.penalised(penalties, np.zeros(sums.terms))

        self.n = round(totals[0])
        self.terms = candidates[independent_terms(sums.over(candidates))]
        self.separated = is_separated[self.terms]
        self.coefficients = np.where(
            self.separated, SEPARATED_LOG_ODDS * np.sign(sums.gradient[self.terms]), 0.0
        )
        self.steps = 0
        self.settled = not self.n
        self._objective = np.inf if self.n else 0.0
        self._penalties = penalties[self.terms]
        self._tolerance = tolerance
        self._last, self._sums = self.coefficients, None
        if self.n and not self.separated.any():
            self._step(sums.over(self.terms))

    @property
    def done(self) -> bool:
        return self.settled or self.steps >= MAX_STEPS

    @property
    def deviance(self) -> float:
        return self._objective - float(2 * self._penalties @ self.coefficients**2)

    def _step(self, sums: Sums) -> None:
        free_terms = np.flatnonzero(~self.separated)
        step = np.zeros(sums.terms)
        if len(free_terms):
            step[free_terms] = _newton_step(sums.over(free_terms))
        predicted_decrease = float(step @ sums.gradient)
        self.settled = predicted_decrease <= self._tolerance * self.n
        self._objective = (
            max(sums.deviance - predicted_decrease, 0.0)
            if self.settled
            else sums.deviance
        )
        self._last, self._sums, self.coefficients = (
            self.coefficients,
            sums,
            self.coefficients + step,
        )
        self.steps += 1

    def advance(self, sums: Sums) -> None:
        """Take a Newton step from the sums at the current coefficients, or halve the last if the objective rose."""
        sums = sums.penalised(self._penalties, self.coefficients)
        if sums.deviance <= self._objective * (1 + 1e-10):
            self._step(sums)
        else:
            self.coefficients = (self.coefficients + self._last) / 2
            self.steps += 1
        if self.done and not self.settled:
            self.coefficients = self._last

    def std_errors(self) -> np.ndarray:
        if self._sums is None:
            return np.zeros(len(self.terms))
        schur, slopes, diagonal = self._sums.without_wide_terms()
        inverse = _pseudo_inverse(schur)
        return np.sqrt(
            np.abs(
                np.append(
                    inverse.diagonal(),
                    1 / diagonal + (inverse @ slopes * slopes).sum(axis=0),
                )
            )
        )
