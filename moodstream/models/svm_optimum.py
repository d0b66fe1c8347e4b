"""Train a linear SVM to convergence, using the duality gap to bound its suboptimality.

MLlib's solver is adequate for the production model's ten iterations, but it stalls where the hinge loss is not
differentiable and reports no optimality gap. This module minimises a smoothed hinge loss with L-BFGS while
reducing the smoothing width. The same aggregates give a dual feasible point, whose value is a lower bound on the
objective. Each evaluation is one Spark aggregation; only per-term aggregates are collected to the driver.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    concat,
    explode_outer,
    get,
    lit,
)

from moodstream.execution import cached
from moodstream.functions.lookups import constant_array, vocabulary_indices
from moodstream.models.learners import SVM_PENALTY, CountFeatures
from moodstream.models.linear import LinearModel

_INITIAL_SMOOTHING_WIDTH = 0.25
_LBFGS_HISTORY_SIZE = 30


@dataclass(frozen=True)
class OptimisationResult:
    """A fitted model, its ``objective`` (mean hinge loss plus penalty) and a ``lower_bound`` on the optimum."""

    model: LinearModel
    objective: float
    lower_bound: float


@dataclass(frozen=True)
class _Iterate:
    """Objective values and gradient at ``position``, the standardised weights followed by the intercept."""

    position: np.ndarray
    objective: float
    smooth_objective: float
    gradient: np.ndarray
    lower_bound: float
    smoothing_gap: float


class _SvmProblem:
    """The SVM objective over rows of ``label`` and ``known`` term indices. The intercept is indexed after the terms."""

    def __init__(
        self,
        rows: DataFrame,
        n_rows: int,
        means: np.ndarray,
        stddevs: np.ndarray,
        penalty: float,
    ):
        self._rows = rows
        self._n_rows = n_rows
        self._means = means
        self._penalty = penalty
        self._scales = np.divide(
            1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0
        )

    def raw_weights(self, position: np.ndarray) -> np.ndarray:
        """Convert standardised parameters to weights on raw term counts, followed by the intercept."""
        weights = position[:-1] * self._scales
        return np.append(weights, position[-1] - weights @ self._means)

    def evaluate(self, position: np.ndarray, width: float) -> _Iterate:
        dual_sums, (hinge_loss, linear_term, quadratic_term) = self._means_over_rows(
            position, width
        )
        dual_totals = dual_sums[:, -1]
        feature_sums = (
            dual_sums[:, :-1] - np.outer(dual_totals, self._means)
        ) * self._scales
        penalty = self._penalty / 2 * position[:-1] @ position[:-1]

        # Dual feasibility requires equal dual variable totals for both classes, so scale down the larger one.
        balanced_sums = (
            feature_sums
            * np.divide(
                dual_totals.min(), dual_totals, out=np.zeros(2), where=dual_totals > 0
            )[:, None]
        )
        signed_sum = balanced_sums[1] - balanced_sums[0]
        return _Iterate(
            position,
            objective=hinge_loss + penalty,
            smooth_objective=linear_term + width / 2 * quadratic_term + penalty,
            gradient=np.append(
                self._penalty * position[:-1] - (feature_sums[1] - feature_sums[0]),
                dual_totals[0] - dual_totals[1],
            ),
            lower_bound=2 * dual_totals.min()
            - signed_sum @ signed_sum / (2 * self._penalty),
            smoothing_gap=hinge_loss - linear_term,
        )

    def _means_over_rows(
        self, position: np.ndarray, width: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return dual variable sums by class and term, and three loss components, all divided by the row count.

        A row's dual variable (``pull``) is the slope of its smoothed loss. The loss components are summed once
        per row, using extra indices after the intercept's.
        """
        weights = constant_array(self.raw_weights(position).tolist(), "double")
        margin = aggregate(
            "known", lit(0.0), lambda acc, index: acc + get(weights, index)
        )
        loss_exprs = dict(
            enumerate(
                ("greatest(shortfall, 0d)", "pull * shortfall", "pull * (1 - pull)"),
                len(position),
            )
        )
        when_clauses = " ".join(
            f"when {index} then {expr}" for index, expr in loss_exprs.items()
        )
        totals_df = (
            self._rows.withColumn("shortfall", 1 - F.expr("2 * label - 1") * margin)
            .selectExpr(
                "*", f"least(greatest(shortfall / {width}d + 0.5d, 0d), 1d) as pull"
            )
            .withColumn("term", explode_outer(concat("known", lit(list(loss_exprs)))))
            .groupBy("label", "term")
            .agg(F.expr(f"sum(case term {when_clauses} else pull end)"))
        )
        labels, terms, totals = (
            column.to_numpy() for column in totals_df.toArrow().columns
        )
        means = np.zeros((2, len(position) + len(loss_exprs)))
        means[labels, terms] = totals / self._n_rows
        return means[:, : len(position)], means[:, len(position) :].sum(axis=0)


def fit_to_convergence(
    features: CountFeatures,
    penalty: float = SVM_PENALTY,
    tolerance: float = 0.0075,
    max_steps: int = 500,
) -> OptimisationResult:
    """Minimise the SVM objective until the relative duality gap is at most ``tolerance``."""
    terms = features.vocabulary.terms
    class_counts = dict(features.rows.groupBy("class").count().collect())
    if len(class_counts) == 1:
        return OptimisationResult(
            LinearModel(
                features.cleaner, dict.fromkeys(terms, 0.0), 2.0 * max(class_counts) - 1
            ),
            0.0,
            0.0,
        )

    n_rows = sum(class_counts.values())
    feature_indices = array_append(vocabulary_indices(terms, col("tokens")), len(terms))
    with cached(
        features.rows.select(
            col("class").cast("int").alias("label"), feature_indices.alias("known")
        )
    ) as train_df:
        problem = _SvmProblem(
            train_df, n_rows, *_compute_mean_and_std(features, n_rows), penalty
        )
        best, lower_bound = _minimise(problem, len(terms) + 1, tolerance, max_steps)
    *weights, intercept = problem.raw_weights(best.position)
    model = LinearModel.fitted(features.cleaner, terms, weights, intercept)
    return OptimisationResult(model, float(best.objective), float(lower_bound))


def _compute_mean_and_std(
    features: CountFeatures, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sample standard deviation of each term's count.

    Integer arithmetic keeps the standard deviation of a constant count exactly 0.
    """
    count = col("count").cast("bigint")
    counts_df = features.vocabulary.count_rows(features.rows)
    sum_squares = dict(
        counts_df.groupBy("term_index").agg(F.sum(count * count)).collect()
    )
    totals = features.vocabulary.n_occurrences
    variances = [
        (n_rows * sum_squares[index] - total**2) / (n_rows * (n_rows - 1))
        for index, total in enumerate(totals)
    ]
    return np.array(totals) / n_rows, np.sqrt(variances)


def _minimise(
    problem: _SvmProblem, n_params: int, tolerance: float, max_steps: int
) -> tuple[_Iterate, float]:
    width = _INITIAL_SMOOTHING_WIDTH
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    point = best = problem.evaluate(np.zeros(n_params), width)
    lower_bound = point.lower_bound
    for _ in range(max_steps):
        if best.objective - lower_bound <= tolerance * lower_bound:
            return best, lower_bound
        if point.smoothing_gap > max(
            0.6 * tolerance * best.objective, (point.objective - point.lower_bound) / 4
        ):
            width /= 2
            point = problem.evaluate(point.position, width)
        next_point = _backtracking_line_search(
            problem, point, _lbfgs_direction(point.gradient, history), width
        )
        step = next_point.position - point.position
        grad_diff = next_point.gradient - point.gradient
        if step @ grad_diff > 1e-14:
            history.append((step, grad_diff))
        point = next_point
        best = min(best, point, key=lambda iterate: iterate.objective)
        lower_bound = max(lower_bound, point.lower_bound)
    raise RuntimeError(
        f"After {max_steps} steps the objective is {best.objective}, its lower bound {lower_bound}."
    )


def _backtracking_line_search(
    problem: _SvmProblem, point: _Iterate, direction: np.ndarray, width: float
) -> _Iterate:
    """Reduce the step size until the smoothed objective meets the Armijo condition, trying at most 20 sizes."""
    for step_size in 3.0 ** -np.arange(20):
        trial = problem.evaluate(point.position + step_size * direction, width)
        if (
            trial.smooth_objective
            <= point.smooth_objective + 1e-4 * step_size * point.gradient @ direction
        ):
            break
    return trial


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion (Nocedal, 1980)."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction
