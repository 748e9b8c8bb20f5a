"""A sparse rule ensemble (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules: every path from a root to a node is a conjunction of
threshold conditions. Logistic regression with a lasso penalty then selects a sparse subset. The
resulting model is small enough to interpret and compiles to a single Spark expression.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

TREES = 40
DEPTH = 3
SPARSITY = 0.1

_LEARNING_RATE = 0.2
_ROW_SHARE, _FEATURE_SHARE = 0.7, 0.7
_MIN_LEAF_ROWS, _MIN_LEAF_SHARE = 2, 0.004
_MIN_GAIN = 2.0
_MAX_ALIKE = 5
_MAX_NEWTON_STEPS = 30
_MAX_SWEEPS = 60
_TOLERANCE = 1e-4

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @property
    def features(self) -> list[str]:
        return sorted(
            {condition.feature for rule in self.weights for condition in rule}
        )

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of features."""
        terms = [
            when(evaluate_rule(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        ]
        return 1 / (1 + exp(-reduce(add, terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def evaluate_rule(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    """Return whether all conditions hold, on NumPy arrays (training) or Spark columns (scoring)."""
    masks = (
        features[f] > threshold if is_above else features[f] <= threshold
        for f, is_above, threshold in rule
    )
    return reduce(and_, masks)


def fit_rules(
    features: Features, labels: np.ndarray, sparsity: float = SPARSITY
) -> RuleEnsemble:
    """Fit a rule ensemble to labels in [0, 1].

    With fewer than two distinct labels, the model has no rules and predicts the smoothed base rate.

    The L1 penalty is ``sparsity`` times the square root of the row count, matching how the gradient
    of a rule that fits only noise grows. Rules that match the same training rows split one weight
    evenly, so predictions on new rows do not depend on an arbitrary choice among them.
    """
    prior = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    rules_by_mask = defaultdict(list)
    for rule in sorted(dict.fromkeys(_boosted_paths(features, labels, prior)), key=len):
        rules_by_mask[evaluate_rule(rule, features).tobytes()].append(rule)
    design = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(np.frombuffer(mask, bool) for mask in rules_by_mask),
        ]
    )
    intercept, *weights = _lasso_logistic(
        design, labels, sparsity * math.sqrt(len(labels))
    )
    selected = [
        (rules[:_MAX_ALIKE], float(w))
        for rules, w in zip(rules_by_mask.values(), weights)
        if w
    ]
    return RuleEnsemble(
        float(intercept), {r: w / len(rules) for rules, w in selected for r in rules}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _boosted_paths(
    features: Features, labels: np.ndarray, prior: float
) -> Iterator[Rule]:
    """Grow gradient-boosted trees with row and feature subsampling, yielding each node's path."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    min_leaf = max(_MIN_LEAF_ROWS, int(_MIN_LEAF_SHARE * len(labels)))
    for _ in range(TREES):
        probs = _sigmoid(log_odds)
        grad_hess = np.stack([labels - probs, probs * (1 - probs)])
        sampled_features = {
            name: features[name] for name in features if rng.random() < _FEATURE_SHARE
        }
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < _ROW_SHARE))]
        while nodes:
            path, rows = nodes.pop()
            split = (
                _best_split(sampled_features, grad_hess, rows, min_leaf)
                if len(path) < DEPTH
                else None
            )
            for branch in (split, split._replace(is_above=False)) if split else ():
                nodes.append(
                    ((*path, branch), rows[evaluate_rule((branch,), features)[rows]])
                )
                yield tuple(sorted((*path, branch)))
            if path and not split:
                gradient, hessian = grad_hess[:, rows].sum(axis=1)
                log_odds[evaluate_rule(path, features)] += (
                    _LEARNING_RATE * gradient / (hessian + 1)
                )


def _best_split(
    features: Features, grad_hess: np.ndarray, rows: np.ndarray, min_leaf: int
) -> Condition | None:
    """Find the split with the highest second-order gain, using midpoints as thresholds."""

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + 1)

    best, best_gain = None, _MIN_GAIN
    left_sizes = np.arange(min_leaf, len(rows) - min_leaf + 1)
    for name, column in features.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        values, sums = column[order], np.cumsum(grad_hess[:, order], axis=1)
        split_indices = left_sizes[values[left_sizes - 1] < values[left_sizes]]
        left_sums = sums[:, split_indices - 1]
        total = sums[:, -1:]
        gains = (
            score_leaf(left_sums) + score_leaf(total - left_sums) - score_leaf(total)
        )
        if gains.max(initial=0) > best_gain:
            split_index = split_indices[gains.argmax()]
            best_gain = gains.max()
            best = Condition(
                name, True, float(values[split_index - 1] + values[split_index]) / 2
            )
    return best


def _lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L1-penalised logistic regression, solving each Newton step by coordinate descent.

    The first column (the intercept) is not penalised.
    """
    keys = np.packbits(design, axis=1)
    _, unique_indices, group_ids = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    design, counts, label_sums = (
        design[unique_indices] * 1.0,
        np.bincount(group_ids),
        np.bincount(group_ids, labels),
    )
    penalties = np.where(np.arange(design.shape[1]) > 0, penalty, 0)

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            counts @ np.logaddexp(0, log_odds)
            - label_sums @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        hessian = design.T * (counts * (probs * (1 - probs) + 1e-6)) @ design
        new_weights = _coordinate_descent(
            weights, design.T @ (label_sums - counts * probs), hessian, penalties
        )
        while loss(new_weights) > loss(weights) + _TOLERANCE:
            new_weights = (new_weights + weights) / 2
        weights, improvement = new_weights, loss(weights) - loss(new_weights)
        if improvement < _TOLERANCE * loss(weights):
            break
    return weights


def _coordinate_descent(
    weights: np.ndarray,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by soft-thresholding one weight at a time."""
    weights = weights.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > penalties)):
            unpenalised = neg_gradient[j] + hessian[j, j] * weights[j]
            new_weight = (
                math.copysign(max(abs(unpenalised) - penalties[j], 0), unpenalised)
                / hessian[j, j]
            )
            neg_gradient = neg_gradient - hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
