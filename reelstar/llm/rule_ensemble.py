"""Fit a sparse rule ensemble on a bounded sample (Friedman and Popescu, 2008).

Shallow boosted trees are used only to generate candidate rules, one per root-to-node path. A logistic
regression with a lasso penalty then weights the rules, shrinking most weights to zero.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SPLIT_CANDIDATES = 64
MIN_LEAF_ROWS = 3
LEARNING_RATE = 0.2
PENALTIES = (0.03, 0.01, 0.003, 0.001, 0.0003)
VALIDATION_SHARE = 0.25
MAX_NEWTON_STEPS = 20
MAX_SWEEPS = 50
TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A split condition: `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: int
    above: bool
    threshold: float


DecisionPath = tuple[Condition, ...]


def fit_rule_ensemble(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> tuple[float, dict[DecisionPath, float]]:
    """Return the fitted intercept and nonzero rule weights. The penalty is selected on a validation split."""
    rng = np.random.default_rng(seed)
    paths, rule_masks = _deduplicate_rules(
        features, _fit_boosted_paths(features, labels, trees, depth, rng)
    )
    if not paths:
        return _prior_log_odds(labels), {}
    design = np.column_stack([np.ones(len(labels), bool), *rule_masks]).astype(
        np.float32
    )
    held_out = rng.random(len(labels)) < VALIDATION_SHARE
    candidates = _lasso_path(design[~held_out], labels[~held_out], PENALTIES)
    best_idx = int(
        np.argmin(
            [
                _log_loss(design[held_out] @ weights, labels[held_out])
                for weights in candidates
            ]
        )
    )
    *_, weights = _lasso_path(design, labels, PENALTIES[: best_idx + 1])
    return float(weights[0]), {
        path: float(w) for path, w in zip(paths, weights[1:], strict=True) if w
    }


def _fit_boosted_paths(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> list[DecisionPath]:
    if len(np.unique(labels)) < 2:
        return []
    thresholds = [_split_points(column) for column in features.T]
    bins = [
        np.searchsorted(points, column)
        for points, column in zip(thresholds, features.T, strict=True)
    ]
    logits = np.full(len(labels), _prior_log_odds(labels))
    paths = []
    for _ in range(trees):
        # Subsample half of the rows and two thirds of the features per tree to diversify the candidate rules.
        row_mask = rng.random(len(labels)) < 0.5
        feature_subset = rng.permutation(len(bins))[: max(1, 2 * len(bins) // 3)]
        probabilities = _sigmoid(logits)
        row_stats = (
            np.stack(
                [
                    labels - probabilities,
                    probabilities * (1 - probabilities),
                    np.ones(len(labels)),
                ]
            )
            * row_mask
        )
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            node_stats = row_stats[:, rows]
            splits = [
                (*_find_best_split(bins[f][rows], node_stats), int(f))
                for f in feature_subset
                if len(path) < depth
            ]
            gain, last_bin, feature = max(splits, default=(0, 0, 0))
            if gain <= 0:
                logits[rows] += (
                    LEARNING_RATE * node_stats[0].sum() / (node_stats[1].sum() + 1)
                )
                continue
            for above in (False, True):
                paths.append(
                    (
                        *path,
                        Condition(feature, above, float(thresholds[feature][last_bin])),
                    )
                )
                nodes.append(
                    (paths[-1], rows[(bins[feature][rows] > last_bin) == above])
                )
    return paths


def _split_points(column: np.ndarray) -> np.ndarray:
    quantiles = np.unique(
        np.quantile(column, np.linspace(0, 1, SPLIT_CANDIDATES + 1), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _find_best_split(bins: np.ndarray, row_stats: np.ndarray) -> tuple[float, int]:
    """Return the best split's gain and last left bin. `row_stats` holds negative gradients, Hessians and counts."""
    left = np.cumsum([np.bincount(bins, stat) for stat in row_stats], axis=1)
    total = left[:, -1:]
    right = total - left
    gains = (
        left[0] ** 2 / (left[1] + 1)
        + right[0] ** 2 / (right[1] + 1)
        - total[0] ** 2 / (total[1] + 1)
    )
    gains[np.minimum(left[2], right[2]) < MIN_LEAF_ROWS] = 0
    return float(gains.max()), int(gains.argmax())


def _deduplicate_rules(
    features: np.ndarray, paths: list[DecisionPath]
) -> tuple[list[DecisionPath], list[np.ndarray]]:
    """Deduplicate paths that match the same rows, keeping the shortest. Return the paths and their row masks."""
    by_mask = {}
    for path in sorted(paths, key=len):
        mask = np.logical_and.reduce(
            [(features[:, c.feature] > c.threshold) == c.above for c in path]
        )
        by_mask.setdefault(np.packbits(mask).tobytes(), (path, mask))
    return [path for path, _ in by_mask.values()], [
        mask for _, mask in by_mask.values()
    ]


def _lasso_path(
    design: np.ndarray, labels: np.ndarray, penalties: tuple[float, ...]
) -> Iterator[np.ndarray]:
    """Yield weights for decreasing penalties using proximal Newton steps. Column 0 is the unpenalized intercept."""
    weights = np.zeros(design.shape[1], np.float32)
    weights[0] = _prior_log_odds(labels)
    for penalty in penalties:
        l1_penalties = np.r_[0, np.full(len(weights) - 1, penalty * len(labels))]
        for _ in range(MAX_NEWTON_STEPS):
            step = _newton_step(design, labels, weights, l1_penalties)
            weights = weights + step
            if np.abs(step).max() < 10 * TOLERANCE:
                break
        yield weights


def _newton_step(
    design: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimize the penalized quadratic model by coordinate descent, then apply a backtracking line search."""
    probabilities = _sigmoid(design @ weights)
    neg_gradient = (labels - probabilities).astype(np.float32) @ design
    active = np.flatnonzero((weights != 0) | (np.abs(neg_gradient) >= l1_penalties))
    scaled = design[:, active] * np.sqrt(probabilities * (1 - probabilities))[:, None]
    hessian = scaled.T @ scaled + TOLERANCE * np.eye(len(active))
    step = np.zeros_like(weights)
    neg_gradient = neg_gradient[active].astype(float)
    for _ in range(MAX_SWEEPS):
        prev_step = step.copy()
        for i, rule_idx in enumerate(active):
            current = weights[rule_idx] + step[rule_idx]
            rho = neg_gradient[i] + hessian[i, i] * current
            updated = (
                np.sign(rho) * max(abs(rho) - l1_penalties[rule_idx], 0) / hessian[i, i]
            )
            if updated != current:
                neg_gradient -= hessian[i] * (updated - current)
                step[rule_idx] = updated - weights[rule_idx]
        if np.abs(step - prev_step).max() < TOLERANCE:
            break

    def objective(candidate: np.ndarray) -> float:
        return _log_loss(design @ candidate, labels) + l1_penalties @ np.abs(candidate)

    while (
        objective(weights + step) > objective(weights)
        and np.abs(step).max() >= TOLERANCE
    ):
        step /= 2
    return step


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float((np.logaddexp(0, logits) - labels * logits).sum())
