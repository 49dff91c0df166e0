"""Cumulative-link regression: P(grade >= k) = sigmoid(score - threshold k), for binary features."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_THRESHOLD_RIDGE = 1e-3
_CURVATURE_PER_EXAMPLE = 0.01
_ENTRY_BATCH_SIZE = 1 << 17


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _build_thresholds(steps: np.ndarray) -> np.ndarray:
    """Build thresholds from an initial value and softplus increments, which guarantee ordering."""
    return np.cumsum(np.concatenate([steps[:1], np.logaddexp(0, steps[1:])]))


def _sparse_matvec(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Multiply by a sparse 0/1 matrix, summing the source values for each of ``size`` targets."""
    sums = np.zeros(size)
    for start in range(0, len(sources), _ENTRY_BATCH_SIZE):
        batch = slice(start, start + _ENTRY_BATCH_SIZE)
        sums += np.bincount(targets[batch], values.take(sources[batch]), size)
    return sums


def compute_grade_log_ratios(
    rows: np.ndarray, features: np.ndarray, grades: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's highest to lowest per-grade frequency.

    Observed counts are compared with the counts expected under independence. Both use add-one
    smoothing, so a rare feature needs several examples to reach a large ratio.
    """
    grade_masks = np.unique(grades)[:, None] == grades
    observed = np.array(
        [_sparse_matvec(mask, rows, features, n_features) for mask in grade_masks]
    )
    expected = np.outer(grade_masks.mean(axis=1), observed.sum(axis=0))
    return np.ptp(np.log1p(observed) - np.log1p(expected), axis=0)


def fit_cumulative_logit(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    n_grades: int,
    ridge: float,
    scales: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ordered thresholds by penalised maximum likelihood.

    Example ``rows[i]`` has feature ``features[i]``. Grades range from 0 to ``n_grades - 1``. Each
    weight is penalised relative to its entry in ``scales``, so a larger scale means weaker
    regularisation.
    """
    # Precondition by the approximate curvature; otherwise frequent features stall convergence.
    feature_counts = _sparse_matvec(np.ones(len(grades)), rows, features, n_features)
    curvature = ridge + _CURVATURE_PER_EXAMPLE * feature_counts * scales**2
    preconditioner = scales / np.sqrt(curvature)
    penalty = ridge / curvature

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        steps = params[n_features:]
        scores = _sparse_matvec(preconditioner * weights, features, rows, len(grades))
        bounds = np.concatenate([[-np.inf], _build_thresholds(steps), [np.inf]])
        lo_margin = scores - bounds[grades]
        hi_margin = bounds[grades + 1] - scores
        gap_term = -np.expm1(-np.maximum(lo_margin + hi_margin, 1e-12))
        loss = (
            np.logaddexp(0, -lo_margin) + np.logaddexp(0, -hi_margin) - np.log(gap_term)
        ).sum()

        lo_grad = _sigmoid(-lo_margin) + 1 / gap_term - 1
        hi_grad = _sigmoid(-hi_margin) + 1 / gap_term - 1
        weight_grad = preconditioner * _sparse_matvec(
            hi_grad - lo_grad, rows, features, n_features
        )
        lo_sums, hi_sums = (
            np.bincount(grades, grad, n_grades) for grad in (lo_grad, hi_grad)
        )
        threshold_grad = lo_sums[1:] - hi_sums[:-1]
        step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], _sigmoid(steps[1:])]
        )
        ridge_grad = np.concatenate([penalty * weights, _THRESHOLD_RIDGE * steps])
        return (
            loss + ridge_grad @ params / 2,
            np.concatenate([weight_grad, step_grad]) + ridge_grad,
        )

    solution = _minimise(objective, np.zeros(n_features + n_grades - 1))
    return preconditioner * solution[:n_features], _build_thresholds(
        solution[n_features:]
    )


def _minimise(objective: Objective, x: np.ndarray, max_iter: int = 300) -> np.ndarray:
    """Minimise the objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, grad = objective(x)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        if history:
            direction = direction * (
                np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
            )
        for s, y in history:
            direction = direction + (alphas.pop() - y @ direction / (s @ y)) * s

        while (trial := objective(x + direction))[0] > loss + 1e-4 * (grad @ direction):
            direction = direction / 2
        if direction @ (trial[1] - grad) > 1e-12:
            history.append((direction, trial[1] - grad))
        x, improvement, (loss, grad) = x + direction, loss - trial[0], trial
        if improvement <= 1e-7 * loss:
            break
    return x
