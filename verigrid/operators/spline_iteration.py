"""Matrix-free, preconditioned iterative solver for fitting splines to any number of stations.

Given the station kernel matrix A and p_j = sqrt(damping) s_j, the weights w and the misfits m solve

    A w + m = values        (A m) / p - p w = 0

which is far better conditioned than the normal equations. Each iteration has two steps, both with one task per
`station_tree` leaf. First, each leaf solves for corrections that cancel its residuals in its `Outline`, a coarse
approximation of the full system; these are approximate cardinal functions (Beatson, Cherrie and Mouat 1999). Then
`far_field` evaluates the effect of all corrections on the full system. Each iteration reduces the residual more
than tenfold at any problem size, and Anderson (1965) mixing of previous iterates corrects the outlines'
approximation error. Only a few values are stored per station.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.operators import far_field, station_tree
from verigrid.operators.arrow import (
    Record,
    map_cogroups,
    map_groups,
    iter_records,
    stack_record_arrays,
    sum_arrays_by_key,
)
from verigrid.operators.far_field import kernel_deviation, kernel_sums
from verigrid.operators.spline_outline import Outline, build_cell_outlines
from verigrid.operators.station_tree import CELL_KEYS
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    releasing_stages,
)

# The solver converges when no leaf's RMS residual exceeds this fraction of its surface's largest absolute value.
RESIDUAL_TOLERANCE = 1e-7
MOST_PASSES = 60

_SURFACE_KEYS = ("surface",)
_LEAF_KEYS = (*_SURFACE_KEYS, "leaf")
_STATE_ARRAY_COLUMNS = (
    "x",
    "y",
    "penalty",
    "outline",
    "unknowns",
    "residuals",
    "products",
)
_STATE_SCHEMA = "top int, n_places long, scale double, residual double, " + ", ".join(
    f"{n} array<double>" for n in _STATE_ARRAY_COLUMNS
)


@releasing_stages
def solve_iteratively(
    points: DataFrame, values: Sequence[str], depth: int
) -> DataFrame:
    """Return one row per `surface` ID and leaf, with arrays of `x`, `y` and the spline weights for each of `values`.

    `points` needs a `damping` column, and `depth` is the maximum tree depth. Raises ArithmeticError on non-convergence.
    """
    tiebreakers = ["x", "y", *values, *({"station"} & set(points.columns))]
    stations = materialize(
        station_tree.with_hilbert_order(
            points.select(*_SURFACE_KEYS, "damping", *tiebreakers),
            _SURFACE_KEYS,
            tiebreakers,
        )
    )
    leaves = materialize(
        station_tree.pack_into_arrays(
            stations, [*_LEAF_KEYS, "top", "n_places", "damping"], ["x", "y", *values]
        )
    )
    system = _System.of(leaves, depth, len(values))
    state = materialize(system.first_state(stations, leaves, values))
    for iteration in range(1, MOST_PASSES + 1):
        previous_state, (state, residual) = state, system.improved(state)
        release(previous_state)
        logging.getLogger(__name__).info(
            "pass %d leaves a residual of %.1e", iteration, residual
        )
        if residual <= RESIDUAL_TOLERANCE:
            weight_exprs = (
                f"slice(unknowns, {n} * size(x) + 1, size(x)) AS {name}"
                for n, name in enumerate(values)
            )
            return state.selectExpr(
                *_LEAF_KEYS, "top", "n_places", "x", "y", *weight_exprs
            )
    raise ArithmeticError(
        f"a spline's residual is still {residual:.1e} after {MOST_PASSES} passes; raise the damping"
    )


@dataclass(frozen=True)
class _System:
    """Data shared across iterations: the tree cells, and `links` from each leaf to cells covering all stations.

    The solver state has one row per leaf. Its `unknowns` and `residuals` are indexed by iteration (newest first),
    equation, value and station. `products` holds the inner products of the residuals across iterations.
    """

    cells: DataFrame
    n_cells: int
    links: DataFrame
    step_columns: Sequence[str]

    @classmethod
    def of(cls, leaves: DataFrame, depth: int, n_values: int) -> "_System":
        circles = station_tree.compute_bounding_circles(leaves, _SURFACE_KEYS)
        cells, n_cells = materialize_with_count(
            circles.withColumn("reach", F.col("radius") * far_field.SEPARATION_RATIO)
        )
        cells = broadcast_if_small(cells, n_cells)
        leaf_points = leaves.select(*_LEAF_KEYS, "top", "x", "y")
        links = station_tree.traverse_tree(
            leaf_points, cells, _SURFACE_KEYS, depth, station_tree.distance_to_points()
        )
        step_columns = [f"step_{n}" for n in range(2 * n_values)]
        return cls(
            cells,
            n_cells,
            materialize(links.select(*_LEAF_KEYS, *CELL_KEYS, "near")),
            step_columns,
        )

    def first_state(
        self, stations: DataFrame, leaves: DataFrame, values: Sequence[str]
    ) -> DataFrame:
        """Build the initial state, with each leaf's penalties and outline and all unknowns set to zero."""
        leaf_size = station_tree.LEAF_STATIONS

        def initialize_leaf(leaf_table: pa.Table, cells: pa.Table) -> dict[str, list]:
            (leaf,) = iter_records(leaf_table)
            deviation = kernel_deviation(cells, stack_record_arrays(leaf, "xy"))
            leaf["penalty"] = np.sqrt(leaf["damping"]) * np.where(
                deviation > 0, deviation, 1.0
            )
            leaf["outline"] = Outline.around(
                leaf | {"first": leaf["leaf"] * leaf_size}, cells
            ).flattened()
            targets = stack_record_arrays(leaf, values).T
            residuals = np.stack([targets, np.zeros_like(targets)]).reshape(1, -1)
            return _build_state_row(leaf, np.zeros_like(residuals), residuals)

        max_abs_value = F.max(F.greatest(F.lit(0.0), *map(F.abs, values))).alias(
            "scale"
        )
        leaves_with_scale = leaves.join(
            broadcast_if_small(
                stations.groupBy(*_SURFACE_KEYS).agg(max_abs_value), self.n_cells
            ),
            "surface",
        )
        cells = far_field.with_square_moments(leaves, self.cells, _SURFACE_KEYS)
        linked_cells = self._linked(
            cells.join(
                build_cell_outlines(stations, _SURFACE_KEYS).hint("merge"),
                [*_SURFACE_KEYS, *CELL_KEYS],
            )
        )
        linked_cells = linked_cells.select(
            *_LEAF_KEYS,
            *far_field.SUMMARY_COLUMNS,
            *far_field.near_field_columns(),
            "parts",
        )
        return map_cogroups(
            leaves_with_scale, linked_cells, _LEAF_KEYS, initialize_leaf, _STATE_SCHEMA
        )

    def improved(self, state: DataFrame) -> tuple[DataFrame, float]:
        """Run one iteration and return the materialized state and its maximum `residual`."""
        step_columns = self.step_columns

        def update_leaf(leaf_table: pa.Table, cells: pa.Table) -> dict[str, list]:
            (leaf,) = iter_records(leaf_table)
            shape = (2, -1, len(leaf["x"]))
            penalty = leaf["penalty"]
            weights, misfits = step = stack_record_arrays(leaf, step_columns).T.reshape(
                shape
            )
            sums = kernel_sums(cells, step_columns, stack_record_arrays(leaf, "xy"))[
                :, 0
            ].T.reshape(shape)
            residual_reduction = np.stack(
                [sums[0] + misfits, sums[1] / penalty - weights * penalty]
            )
            mixing_weights, unknowns, residuals = _compute_mixing_weights(leaf)
            unknowns = np.vstack([mixing_weights @ unknowns + step.ravel(), unknowns])
            return _build_state_row(
                leaf,
                unknowns,
                np.vstack(
                    [mixing_weights @ residuals - residual_reduction.ravel(), residuals]
                ),
            )

        # Materialize so that a retried task computes its mixing weights from exactly the same sums as the others.
        product_sums = materialize(sum_arrays_by_key(state, _SURFACE_KEYS, "products"))
        state = state.drop("products").join(
            broadcast_if_small(product_sums, self.n_cells), "surface"
        )
        steps = materialize(
            self._steps(state).join(
                state.select(*_LEAF_KEYS, "top", "x", "y").hint("merge"),
                list(_LEAF_KEYS),
            )
        )
        linked_cells = self._linked(
            far_field.with_moments(steps, self.cells, _SURFACE_KEYS, step_columns)
        )
        linked_cells = linked_cells.select(
            *_LEAF_KEYS,
            *far_field.SUMMARY_COLUMNS,
            *far_field.near_field_columns(*step_columns),
        )
        state_with_steps = state.join(
            steps.select(*_LEAF_KEYS, *step_columns).hint("merge"), list(_LEAF_KEYS)
        )
        next_state = map_cogroups(
            state_with_steps, linked_cells, _LEAF_KEYS, update_leaf, _STATE_SCHEMA
        )
        next_state, metrics = materialize_with_metrics(
            next_state, residual=F.max("residual")
        )
        release(steps)
        return next_state, metrics["residual"]

    def _steps(self, state: DataFrame) -> DataFrame:
        """Compute every leaf's corrections and sum them, first by outline segment and then by station."""
        step_columns = self.step_columns
        leaf_size = station_tree.LEAF_STATIONS

        def compute_corrections(leaf_table: pa.Table) -> dict[str, np.ndarray]:
            (leaf,) = iter_records(leaf_table)
            outline, (mixing_weights, _, residuals) = Outline.from_flat(
                leaf["outline"]
            ), _compute_mixing_weights(leaf)
            steps = outline.corrections(
                leaf["leaf"] * leaf_size,
                (mixing_weights @ residuals).reshape(2, -1, len(leaf["x"])),
            )
            return {
                "first": outline.first,
                "last": outline.first + outline.count - 1,
                **dict(zip(step_columns, steps)),
            }

        schema = ", ".join(
            ["first long", "last long", *(f"{name} double" for name in step_columns)]
        )
        step_sums = [F.sum(name).alias(name) for name in step_columns]
        corrections = map_groups(state, _LEAF_KEYS, compute_corrections, schema)
        by_segment = corrections.groupBy(*_SURFACE_KEYS, "first", "last").agg(
            *step_sums
        )
        station_indices_expr = f"sequence(greatest(first, leaf * {leaf_size}), least(last, leaf * {leaf_size} + {leaf_size - 1}))"
        by_leaf = by_segment.withColumn(
            "leaf",
            F.expr(f"explode(sequence(first div {leaf_size}, last div {leaf_size}))"),
        )
        by_station = by_leaf.repartition(*_LEAF_KEYS).withColumn(
            "place", F.explode(F.expr(station_indices_expr))
        )
        return station_tree.pack_into_arrays(
            by_station.groupBy(*_LEAF_KEYS, "place").agg(*step_sums),
            _LEAF_KEYS,
            step_columns,
        )

    def _linked(self, cells: DataFrame) -> DataFrame:
        return self.links.join(cells.hint("merge"), [*_SURFACE_KEYS, *CELL_KEYS])


def _build_state_row(
    leaf: Record, unknowns: np.ndarray, residuals: np.ndarray
) -> dict[str, list]:
    relative_residual = np.sqrt(np.mean(residuals[0] ** 2)) / (leaf["scale"] or 1.0)
    row = leaf | {
        "unknowns": unknowns,
        "residuals": residuals,
        "products": residuals @ residuals.T,
    }
    passthrough_columns = {name: [leaf[name]] for name in ("top", "n_places", "scale")}
    return {
        **passthrough_columns,
        "residual": [relative_residual],
        **{name: [row[name].ravel()] for name in _STATE_ARRAY_COLUMNS},
    }


def _compute_mixing_weights(leaf: Record) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return Anderson weights minimizing the surface's residual, and the leaf's unknowns and residuals by iteration."""
    n_iterations = round(np.sqrt(len(leaf["products"])))
    gram = leaf["products"].reshape(n_iterations, n_iterations)
    norms = np.sqrt(gram.diagonal())
    if norms.min() <= np.finfo(float).eps * norms.max():
        weights = np.arange(n_iterations) == norms.argmin()
    else:
        weights = (
            np.linalg.solve(
                gram / np.outer(norms, norms) + 1e-12 * np.eye(n_iterations), 1 / norms
            )
            / norms
        )
    return (
        weights / weights.sum(),
        leaf["unknowns"].reshape(n_iterations, -1),
        leaf["residuals"].reshape(n_iterations, -1),
    )
