"""Compute removal effects for a sparse Markov chain on the executors.

Removing a state reduces the conversion probability by the state's hitting probability times the probability of
converting from it. For a chain estimated from complete journeys, the hitting probability is the state's arrivals
per journey divided by the expected visits to it in a walk starting there. This requires one linear system per
state, and the systems are distributed across tasks. Each task holds only the distinct transitions, never a dense
transition matrix.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative residual at which the solver is considered converged.
TOLERANCE = 1e-13
STATES_PER_TASK = 1024
_ELEMENTS_PER_BLOCK = 1 << 17
_RESTART_INTERVAL = 30


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Return each `state` with its removal `effect`: the fraction of conversion probability lost without it.

    `transitions` has a row per `source` (null at the start of a journey) and `target`, with the transition count
    in `moves` and the number immediately followed by a payment in `paid`.
    """
    num_tasks = max(
        math.ceil(transitions.select("target").distinct().count() / STATES_PER_TASK), 1
    )

    def solve_task(key: tuple, chain: pa.Table) -> pa.Table:
        return _compute_task_effects(
            chain.sort_by([("target", "ascending"), ("source", "ascending")]),
            key[0].as_py(),
            num_tasks,
        )

    task_id = F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1))).alias("task")
    replicated = transitions.select(
        "source", "target", "moves", "paid", task_id
    ).repartition(2 * num_tasks, "task")
    state_type = transitions.schema["target"].dataType.simpleString()
    return replicated.groupBy("task").applyInArrow(
        solve_task, f"state {state_type}, effect double"
    )


def _compute_task_effects(chain: pa.Table, task_id: int, num_tasks: int) -> pa.Table:
    states = pc.unique(chain["target"])
    source, target = (
        pc.index_in(chain[column], states).fill_null(-1).to_numpy()
        for column in ("source", "target")
    )
    counts = chain["moves"].to_numpy()
    num_states = len(states)
    arrivals = np.bincount(target, counts)
    conversions = np.bincount(target, chain["paid"].to_numpy())

    # Scaling by sqrt(arrivals) makes the system's symmetric part positive definite, so the solver cannot stagnate.
    source, target, counts, scale = (
        source[source >= 0],
        target[source >= 0],
        counts[source >= 0],
        np.sqrt(arrivals),
    )
    weights = counts / (scale[source] * scale[target])

    def matvec(vectors: np.ndarray) -> np.ndarray:
        return vectors - np.array(
            [
                np.bincount(source, weights * vector[target], num_states)
                for vector in vectors
            ]
        )

    conversion_probs = (
        _solve_linear_system(matvec, (conversions / scale)[None, :])[0] / scale
    )
    task_states = np.arange(task_id, num_states, num_tasks)
    expected_visits = np.ones(num_states)
    cycle_candidates = task_states[
        np.isin(task_states, source)
        & np.isin(task_states, target)
        & (conversion_probs[task_states] > 0)
    ]
    block_size = max(_ELEMENTS_PER_BLOCK // num_states, 1)
    for offset in range(0, len(cycle_candidates), block_size):
        block = cycle_candidates[offset : offset + block_size]
        start_mask = block[:, None] == np.arange(num_states)
        expected_visits[block] = _solve_linear_system(matvec, start_mask.astype(float))[
            start_mask
        ]
    effects = np.where(
        conversion_probs > 0,
        arrivals / expected_visits * conversion_probs / (conversions.sum() or 1),
        0.0,
    )
    return pa.table({"state": states.take(task_states), "effect": effects[task_states]})


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the system for each row of `rhs` using the restarted generalized conjugate residual (GCR) method."""

    def rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", a, b)[:, None]

    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    basis = []
    threshold = TOLERANCE**2 * rowwise_dot(rhs, rhs)
    while (unconverged := rowwise_dot(residual, residual) > threshold).any():
        direction = residual * unconverged
        image = matvec(direction)
        for prev_direction, prev_image in basis:
            projection = rowwise_dot(image, prev_image)
            direction -= projection * prev_direction
            image -= projection * prev_image
        norm = np.sqrt(rowwise_dot(image, image))
        norm[norm == 0] = 1
        direction, image = direction / norm, image / norm
        step_size = rowwise_dot(residual, image)
        solution += step_size * direction
        residual -= step_size * image
        basis = [*basis, (direction, image)] if len(basis) < _RESTART_INTERVAL else []
    return solution
