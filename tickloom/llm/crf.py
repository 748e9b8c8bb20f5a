"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

An item is a hashable collection of feature names, and a chain is a sequence of items. Training and
decoding are vectorised across chains and advance one position at a time.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets

TRAINING_ITERATIONS = 80
L2_PENALTY = 0.02

Chain = Sequence[Collection[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: feature weights for label 1 and transition scores between labels."""

    weights: Mapping[str, float]
    transitions: np.ndarray

    def decode(self, chains: Sequence[Chain]) -> list[np.ndarray]:
        """Return the most probable label sequence for each chain using the Viterbi algorithm."""
        items, item_ids, offsets, steps = _flatten_chains(chains)
        scores = np.array(
            [sum(self.weights.get(name, 0.0) for name in item) for item in items]
        )
        best_scores = np.column_stack([np.zeros(len(item_ids)), scores[item_ids]])
        backpointers = np.zeros(best_scores.shape, np.int64)
        for idx in steps:
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in reversed(steps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return np.split(labels, offsets[1:-1])


def fit_crf(
    chains: Sequence[Chain], labels: Sequence[Sequence[bool]]
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with Rprop."""
    items, item_ids, _, steps = _flatten_chains(chains)
    features = sorted({name for item in items for name in item})
    design = np.array(
        [[name in item for name in features] for item in items], float, ndmin=2
    )
    y_true = np.array(
        [label for chain_labels in labels for label in chain_labels], np.int64
    )
    observed_counts = np.zeros((2, 2))
    for idx in steps:
        np.add.at(observed_counts, (y_true[idx - 1], y_true[idx]), 1)

    params = np.zeros(len(features) + 4)
    weights = params[:-4]
    transitions = params[-4:].reshape(2, 2)
    step_sizes = np.full(len(params), 0.1)
    prev_sign = np.zeros(len(params))
    for _ in range(TRAINING_ITERATIONS):
        probs, expected_counts = forward_backward(
            (design @ weights)[item_ids], transitions, steps
        )
        weight_grad = np.bincount(item_ids, y_true - probs, len(design)) @ design
        sign = np.sign(
            np.append(weight_grad, observed_counts - expected_counts)
            - L2_PENALTY * params
        )
        agreement = sign * prev_sign
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_sign = np.where(agreement < 0, 0, sign)
        params += step_sizes * prev_sign
    return LinearChainCRF(dict(zip(features, weights.tolist())), transitions.copy())


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, steps: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1 and the expected transition counts."""

    def normalise(rows: np.ndarray) -> np.ndarray:
        return rows / (rows[:, :1] + rows[:, 1:])

    emissions = normalise(np.exp(np.column_stack([-scores, scores]) / 2))
    potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for idx in steps:
        forward[idx] = normalise(forward[idx - 1] @ potentials * emissions[idx])
    for idx in reversed(steps):
        backward[idx - 1] = normalise(emissions[idx] * backward[idx] @ potentials.T)
    next_idx = np.concatenate([np.arange(0), *steps])
    pair_probs = (
        forward[next_idx - 1, :, None]
        * potentials
        * (emissions * backward)[next_idx, None, :]
    )
    pair_probs /= pair_probs.sum(axis=(1, 2), keepdims=True)
    return normalise(forward * backward)[:, 1], pair_probs.sum(axis=0)


def _flatten_chains(
    chains: Sequence[Chain],
) -> tuple[list, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct items, the flattened item ids, the chain offsets and the time steps.

    The steps hold the flat indices of every chain's second item, then third item, and so on.
    """
    item_to_id: dict[Collection[str], int] = {}
    item_ids = [
        item_to_id.setdefault(item, len(item_to_id))
        for chain in chains
        for item in chain
    ]
    offsets = lengths_to_offsets([len(chain) for chain in chains])
    idx, ends, steps = offsets[:-1], offsets[1:], []
    while (has_next := idx + 1 < ends).any():
        idx, ends = idx[has_next] + 1, ends[has_next]
        steps.append(idx)
    return list(item_to_id), np.array(item_ids, np.int64), offsets, steps
