"""Simple, unoptimised pandas reference implementations of the models, used to verify the Spark jobs."""

import numpy as np
import pandas as pd

from callcast.domain.rules_sql import USABLE_CALLS
from tests.support import run_sql

FLAGS = ["cancel_start", "status_request_start", "is_cancelled"]
DURATIONS = ["age_of_reservation", "distance_to_checkin"]
PREDICTOR_COLUMNS = [*FLAGS, *DURATIONS, "call_source", "call_start_day"]
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def load_usable_calls(data_dir):
    sql = f"SELECT usable.*, hotel_id, call_start_time FROM {USABLE_CALLS} usable JOIN calls USING (call_id)"
    return run_sql(sql, data_dir).to_pandas()


class ReferenceLogisticRegression:
    """Logistic regression fitted by iteratively reweighted least squares (IRLS) on a dense design matrix."""

    def __init__(self, train, predictors=PREDICTOR_COLUMNS):
        self.train, self.predictors = train, predictors
        design_matrix = self.matrix(train)
        x = design_matrix.to_numpy(float)
        y = train.core_topic.to_numpy()
        beta = np.zeros(x.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-x @ beta))
            sqrt_weights = np.sqrt(p * (1 - p))
            beta += np.linalg.lstsq(x * sqrt_weights[:, None], (y - p) / sqrt_weights)[
                0
            ]
        self.estimates = dict(zip(design_matrix, beta, strict=True))
        self.errors = dict(
            zip(
                design_matrix,
                np.sqrt(np.linalg.inv((x.T * sqrt_weights**2) @ x).diagonal()),
                strict=True,
            )
        )
        self.deviance = -2 * np.log(np.where(y == 1, p, 1 - p)).sum()
        self.aic = self.deviance + 2 * len(beta)

    def matrix(self, calls):
        terms = {"intercept": np.ones(len(calls))}
        for name in self.predictors:
            if name in ("call_source", "call_start_day", "property_type"):
                levels = sorted(
                    set(self.train[name]),
                    key=WEEKDAYS.index if name == "call_start_day" else None,
                )
                terms |= {
                    f"{name}={level}": calls[name] == level for level in levels[1:]
                }
            else:
                terms[name] = calls[name] / (86_400 if name in DURATIONS else 1)
        return pd.DataFrame(terms)

    def probability(self, calls):
        return 1 / (
            1
            + np.exp(
                -self.matrix(calls).to_numpy(float) @ list(self.estimates.values())
            )
        )


def count_forest_votes(nodes, calls):
    """Count the class 1 votes for each call by traversing every tree in the forest's node table."""
    nodes_by_id = {(node["tree"], node["node"]): node for node in nodes.to_pylist()}
    votes = np.zeros(len(calls), int)

    def traverse(tree_id, node_id, row_mask):
        node = nodes_by_id[tree_id, node_id]
        if node["leaf_class"] is not None:
            votes[row_mask] += node["leaf_class"]
            return
        values = calls[node["predictor"]]
        left_mask = np.array(
            values.isin(node["left_levels"])
            if node["threshold"] is None
            else values <= node["threshold"]
        )
        traverse(tree_id, node["left_child"], row_mask & left_mask)
        traverse(tree_id, node["right_child"], row_mask & ~left_mask)

    for tree_id in {tree_id for tree_id, _ in nodes_by_id}:
        traverse(tree_id, 1, np.ones(len(calls), bool))
    return votes
