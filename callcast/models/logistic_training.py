"""Logistic regression training by Newton's method, with multiple models sharing each pass over the data.

Cross-validation, backtests and predictor searches therefore scan the data as often as a single fit does,
usually four or five times.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from callcast.models.logistic import LogisticModel, Term
from callcast.models.logistic_passes import (
    Design,
    SumsRequest,
    build_design,
    pack_rows,
    compute_initial_sums,
    compute_sums,
)
from callcast.models.newton import DEFAULT_TOLERANCE, NewtonSolver, Sums, varying_terms
from callcast.operators.encoding import Predictor, term_name
from callcast.runtime import cached

log = logging.getLogger(__name__)

# Standard errors are computed before the final step, so fits that report them use a tighter tolerance.
_REPORTING_TOLERANCE = 1e-15


class FitSpec(NamedTuple):
    """A model to fit: the names of its predictors and the parts it trains on. ``None`` means all."""

    predictors: Collection[str] | None = None
    parts: Collection[int] | None = None


class _FitState:
    """Training state for one model. Its levels, and therefore its baselines, come from its own training rows."""

    def __init__(
        self,
        design: Design,
        initial_sums: Mapping[int, np.ndarray],
        spec: FitSpec,
        tolerance: float,
    ) -> None:
        self.all_terms = design.terms
        self.parts = (
            list(initial_sums)
            if spec.parts is None
            else [part for part in spec.parts if part in initial_sums]
        )
        self.predictors = tuple(
            p
            for p in design.predictors
            if spec.predictors is None or p.name in spec.predictors
        )
        sums = sum(
            (initial_sums[part] for part in self.parts),
            Sums.zeros(len(design.terms), design.first_wide),
        )
        totals = sums.totals_at_zero

        self.levels, self.terms = {}, [0]
        for predictor in self.predictors:
            predictor_terms = design.spans[predictor.name]
            if predictor.categorical:
                observed_terms = [term for term in predictor_terms if totals[term] > 0]
                self.levels[predictor.name] = [
                    self.all_terms[term][1] for term in observed_terms
                ]
                predictor_terms = (
                    observed_terms
                    if predictor.is_shrunk_category
                    else observed_terms[1:]
                )
            self.terms += predictor_terms

        self.parameters = 1 + int(varying_terms(sums)[self.terms].sum())
        self.search = NewtonSolver(
            sums, sorted(self.terms), design.penalties, tolerance
        )

    def request(self) -> SumsRequest:
        return SumsRequest(self.parts, self.search.terms, self.search.coefficients)

    def model(self) -> LogisticModel:
        solver = self.search
        estimates = dict(zip(solver.terms, solver.coefficients.tolist(), strict=True))
        std_errors = dict(zip(solver.terms, solver.std_errors().tolist(), strict=True))
        separated = tuple(
            term_name(*self.all_terms[term])
            for term in np.compress(solver.separated, solver.terms)
        )
        return LogisticModel(
            predictors=self.predictors,
            levels=self.levels,
            terms=tuple(
                Term(*self.all_terms[term], estimates.get(term), std_errors.get(term))
                for term in self.terms
            ),
            n=solver.n,
            parameters=self.parameters,
            deviance=solver.deviance,
            steps=solver.steps,
            converged=solver.n > 0 and solver.settled and not separated,
            separated=separated,
        )


class LogisticTrainer:
    """Fits models to one cached DataFrame. Create instances with ``logistic_trainer``."""

    def __init__(self, packed_df: DataFrame, design: Design) -> None:
        self.design = design
        self._packed = packed_df
        self._at_zero = compute_initial_sums(packed_df, design)

    @property
    def part_sizes(self) -> dict[int, int]:
        """The row count of each part, ordered by part ID."""
        return {
            part: round(sums.totals_at_zero[0]) for part, sums in self._at_zero.items()
        }

    def fit(
        self, specs: Sequence[FitSpec], tolerance: float = DEFAULT_TOLERANCE
    ) -> list[LogisticModel]:
        """Fit one model per spec, sharing each pass over the data."""
        states = [
            _FitState(self.design, self._at_zero, spec, tolerance) for spec in specs
        ]
        while active_states := [state for state in states if not state.search.done]:
            all_sums = compute_sums(
                self._packed, self.design, [state.request() for state in active_states]
            )
            for state, sums in zip(active_states, all_sums, strict=True):
                state.search.advance(sums)
        return [state.model() for state in states]


@contextmanager
def logistic_trainer(
    rows: DataFrame,
    label: str,
    predictors: Sequence[Predictor],
    part: str | None = None,
) -> Iterator[LogisticTrainer]:
    """Yield a trainer for rows with a 0/1 label, cached until the context exits. Rows with a null or NaN are dropped.

    ``part`` names an integer column, such as a fold or a month, used to select each model's training rows.
    """
    with cached(pack_rows(rows, label, predictors, part)) as packed_df:
        yield LogisticTrainer(packed_df, build_design(packed_df, predictors))


def fit_logistic(
    rows: DataFrame, label: str, predictors: Sequence[Predictor]
) -> LogisticModel:
    """Fit one model to all rows and log its convergence status."""
    with logistic_trainer(rows, label, predictors) as trainer:
        [model] = trainer.fit([FitSpec()], _REPORTING_TOLERANCE)
    if model.converged:
        log.info("logistic fit on %d rows converged in %d steps", model.n, model.steps)
    elif model.separated:
        log.warning(
            "logistic fit: %s occurs in one class only and has no finite estimate",
            ", ".join(model.separated),
        )
    else:
        log.warning(
            "logistic fit on %d rows did not converge in %d steps", model.n, model.steps
        )
    return model
