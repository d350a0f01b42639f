"""Executor-side linear algebra for the weather model.

With the device effects eliminated, a site's least-squares problem is a linear system with one
unknown per day. This module imports nothing from the package, so that it can be shipped to
executors by value.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The solver's target and acceptance limits for the largest daily mean residual, on the log scale.
_TOLERANCE, _ACCEPTED = 1e-13, 1e-9
_DEVICES_PER_BLOCK = 2048


def fit_site(rows: pa.Table) -> pa.Table:
    """Add ``log_expected`` to all rows of a site. Memory use is linear in the row count."""
    _, device = _encode(rows["hw_id"])
    _, day = _encode(rows["reading_date"])
    log_current = rows["log_current"].to_numpy()
    rows_per_device = np.bincount(device)

    def demean(values: np.ndarray) -> np.ndarray:
        return values - (np.bincount(device, values) / rows_per_device)[device]

    effects = _solve_with_restarts(
        lambda x: np.bincount(day, demean(x[day])),
        np.bincount(day, demean(log_current)),
        np.bincount(day),
    )
    return rows.append_column(
        "log_expected", pa.array(log_current - demean(log_current - effects[day]))
    )


def partial_equations(cells: pa.Table) -> pa.Table:
    """Return a device subset's contribution to its site's system, one row per non-zero coefficient.

    ``cells`` must include every cell of each device in the subset. Diagonal entries also carry
    their day's right-hand side and weight.
    """
    _, device = _encode(cells["hw_id"])
    dates, day = _encode(cells["reading_date"])
    weight = cells["weight"].to_numpy()
    log_current = cells["log_current"].to_numpy()
    device_weight = np.bincount(device, weight)
    day_weight = np.bincount(day, weight)
    demeaned = (
        log_current
        - (np.bincount(device, weight * log_current) / device_weight)[device]
    )

    matrix = np.diag(day_weight)
    for block_start in range(0, len(device_weight), _DEVICES_PER_BLOCK):
        in_block = (device >= block_start) & (device < block_start + _DEVICES_PER_BLOCK)
        block = np.zeros((_DEVICES_PER_BLOCK, len(dates)))
        block[device[in_block] - block_start, day[in_block]] = weight[
            in_block
        ] / np.sqrt(device_weight[device[in_block]])
        matrix -= block.T @ block

    row, column = np.nonzero((matrix != 0) | np.eye(len(dates), dtype=bool))
    return pa.table(
        {
            "site_id": pa.repeat(cells["site_id"][0], len(row)),
            "reading_date": dates.take(row),
            "other_date": dates.take(column),
            "coefficient": matrix[row, column],
            "right_side": np.bincount(day, weight * demeaned)[row] * (row == column),
            "weight": day_weight[row] * (row == column),
        }
    )


def solve_equations(equations: pa.Table) -> pa.Table:
    """Solve for a site's day effects from the sum of its :func:`partial_equations`."""
    all_dates = pa.chunked_array(
        equations["reading_date"].chunks + equations["other_date"].chunks
    )
    dates, codes = _encode(all_dates)
    day, other_day = np.split(codes, 2)
    coefficient = equations["coefficient"].to_numpy()
    effects = _solve_with_restarts(
        lambda x: np.bincount(day, coefficient * x[other_day]),
        np.bincount(day, equations["right_side"].to_numpy()),
        np.bincount(day, equations["weight"].to_numpy()),
    )
    site_ids = pa.repeat(equations["site_id"][0], len(dates))
    return pa.table({"site_id": site_ids, "reading_date": dates, "day_effect": effects})


def _encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    encoded = column.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _solve_with_restarts(
    matvec: Callable[[np.ndarray], np.ndarray],
    right_side: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Solve until the residual is acceptable, raising if a restart fails to halve it."""
    solution = np.zeros_like(right_side)
    residual = right_side
    previous_error = np.inf
    while True:
        solution = solution + _conjugate_gradients(matvec, residual, weights)
        residual = right_side - matvec(solution)
        error = np.abs(residual / weights).max()
        if error <= _ACCEPTED:
            return solution
        if not error < previous_error / 2:
            raise ArithmeticError(
                f"The day effects don't converge; a residual of {error:g} stays."
            )
        previous_error = error


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    right_side: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run conjugate gradients once, preconditioned by ``weights``. The system may be singular."""
    solution = np.zeros_like(right_side)
    residual = right_side
    direction = residual / weights
    rho = residual @ direction
    # Exact arithmetic would need at most one step per unknown.
    for _ in range(10 * len(solution)):
        product = matvec(direction)
        curvature = direction @ product
        is_flat = curvature <= _TOLERANCE * (direction**2 @ weights)
        if is_flat or np.abs(residual / weights).max() <= _TOLERANCE:
            break
        solution = solution + rho / curvature * direction
        residual = residual - rho / curvature * product
        rho, previous_rho = residual @ (residual / weights), rho
        direction = residual / weights + rho / previous_rho * direction
    return solution
