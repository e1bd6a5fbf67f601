"""Reference models defined as lists of linear constraints and solved with algorithms the library doesn't use."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from tests.helpers import get_values

MAX_TRIALS = 300_000


class ReferenceModel:
    """Linear model with an ``upper_bound`` per variable. The objective is ``reward`` per impression minus penalties."""

    def __init__(self, variables: list[dict], reward: float = 1) -> None:
        self.variables, self.reward = variables, reward
        self.upper = np.array(
            [variable["upper_bound"] for variable in variables], float
        )
        self.limits: list[tuple[dict[int, float], float, float]] = []

    def groups(self, key_columns) -> dict[tuple, dict[int, float]]:
        coeffs_by_group = defaultdict(dict)
        for index, variable in enumerate(self.variables):
            coeffs_by_group[get_values(variable, key_columns)][index] = 1.0
        return coeffs_by_group

    def at_most(
        self, coeffs: dict[int, float], bound: float, penalty: float = math.inf
    ) -> None:
        if penalty == math.inf:
            self.upper[list(coeffs)] = self.upper[list(coeffs)].clip(max=bound)
        if penalty > 0:
            self.limits.append((coeffs, bound, penalty))

    def at_least(self, coeffs: dict[int, float], bound: float, penalty: float) -> None:
        self.at_most(
            {index: -coeff for index, coeff in coeffs.items()}, -bound, penalty
        )

    def with_caps(self, cell_columns) -> ReferenceModel:
        for key_columns, cap_column in (
            (cell_columns, "cell_cap"),
            (["campaign_id"], "campaign_cap"),
        ):
            for coeffs in self.groups(key_columns).values():
                self.at_most(coeffs, self.variables[min(coeffs)][cap_column])
        return self

    def value(self, amounts) -> np.ndarray:
        """Return the objective value of a plan (or one plan per column), or -inf if it violates a hard constraint."""
        amounts = np.asarray(amounts, float)
        objective = self.reward * amounts.sum(axis=0)
        for coeffs, bound, penalty in self.limits:
            excess = np.array(list(coeffs.values())) @ amounts[list(coeffs)] - bound
            objective = objective - np.where(excess > 0, penalty, 0) * excess
        return objective

    def best_value(self) -> float:
        """Return the exact optimum if all integer plans can be enumerated, else solve the LP relaxation to within 1%."""
        if np.log1p(self.upper).sum() > math.log(MAX_TRIALS):
            return self._best_fraction()
        return self.value(
            np.indices(self.upper.astype(int) + 1).reshape(len(self.upper), -1)
        ).max()

    def _best_fraction(self) -> float:
        """Solve the LP relaxation with the restarted Chambolle-Pock primal-dual method.

        Each variable is scaled to a fraction of its upper bound.
        """
        entries = [
            (row, *term)
            for row, (coeffs, _, _) in enumerate(self.limits)
            for term in coeffs.items()
        ]
        row, column, coefficient = map(np.array, zip(*entries))
        coefficient = coefficient * self.upper[column]
        bound, penalty = (
            np.array([constraint[i] for constraint in self.limits], float)
            for i in (1, 2)
        )
        num_constraints = len(bound)
        num_variables = len(self.upper)
        baseline = self.value(0 * self.upper)
        dual_step = 1 / (np.bincount(row, abs(coefficient), num_constraints) + 1e-9)
        primal_step = 1 / (np.bincount(column, abs(coefficient), num_variables) + 1e-9)

        def compute_lhs(primal: np.ndarray) -> np.ndarray:
            return np.bincount(row, coefficient * primal[column], num_constraints)

        def compute_reduced_costs(dual: np.ndarray) -> np.ndarray:
            return self.reward * self.upper - np.bincount(
                column, coefficient * dual[row], num_variables
            )

        primal, dual, primal_weight = (
            np.zeros(num_variables),
            np.zeros(num_constraints),
            1.0,
        )
        for _ in range(400):
            iterates = [(primal, dual)]
            for _ in range(200):
                next_primal = (
                    primal + primal_step / primal_weight * compute_reduced_costs(dual)
                ).clip(0, 1)
                dual = (
                    dual
                    + dual_step
                    * primal_weight
                    * (compute_lhs(2 * next_primal - primal) - bound)
                ).clip(0, penalty)
                iterates.append((primal := next_primal, dual))
            primal, dual = (np.mean(history, axis=0) for history in zip(*iterates))
            sq_distances = [
                ((dual - iterates[0][1]) ** 2 / dual_step).sum(),
                ((primal - iterates[0][0]) ** 2 / primal_step).sum(),
            ]
            primal_weight = (
                math.sqrt(primal_weight * math.sqrt(sq_distances[0] / sq_distances[1]))
                if min(sq_distances) > 1e-12
                else primal_weight
            )

            feasibility_scale = np.ones(num_variables)
            np.minimum.at(
                feasibility_scale,
                column,
                np.where(penalty == math.inf, bound / (compute_lhs(primal) + 1e-9), 1)[
                    row
                ],
            )
            objective = self.value(
                self.upper * primal * feasibility_scale * (1 - 1e-12)
            )
            dual_bound = compute_reduced_costs(dual).clip(0).sum() + dual @ bound
            if (
                dual_bound - objective
                <= 0.01 * (dual_bound - baseline if self.reward else -objective)
                + 1e-9 * -baseline
            ):
                return objective
        raise AssertionError("the primal-dual method didn't converge")
