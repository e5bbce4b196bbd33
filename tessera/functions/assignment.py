"""The one-to-one assignment of rows to columns with the greatest total value."""

from __future__ import annotations

import numpy as np


def _potentials(cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hungarian method on a square matrix of integers: row and column potentials and the row of each column.

    Rows join one by one, each by the cheapest alternating path to a free column.
    """
    n = len(cost)
    rows, columns, owner = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1)
    for new in range(n):
        least, before, done = np.full(n, np.iinfo(np.int64).max), np.full(n, -1), np.zeros(n, bool)
        row, last = new, -1
        while True:
            slack = cost[row] - rows[row] - columns
            closer = ~done & (slack < least)
            least[closer], before[closer] = slack[closer], last
            open_columns = np.flatnonzero(~done)
            nearest = open_columns[np.argmin(least[open_columns])]
            step = least[nearest]
            reached = np.flatnonzero(done)
            rows[new] += step
            rows[owner[reached]] += step
            columns[reached] -= step
            least[open_columns] -= step
            done[nearest], last = True, nearest
            if owner[nearest] < 0:
                break
            row = owner[nearest]
        while last >= 0:
            owner[last] = owner[before[last]] if before[last] >= 0 else new
            last = before[last]
    return rows, columns, owner


def best_assignment(values: np.ndarray) -> list[int | None]:
    """The column of each row of ``values`` so that the total is greatest, each column at most once.

    Rows beyond the number of columns get None. Among equal totals, the least list counts, None last: each
    row in turn takes the first column with which the others can still reach the greatest total.
    """
    n_rows, n_columns = values.shape
    n = max(n_rows, n_columns)
    cost = np.zeros((n, n), np.int64)
    cost[:n_rows, :n_columns] = -values
    rows, columns, owner = _potentials(cost)
    # Every best assignment consists of pairs without slack, and every full one of such pairs is best.
    free_of_slack = cost - rows[:, None] - columns[None, :] == 0
    column_of = np.argsort(owner)
    open_columns = np.ones(n, bool)
    for row in range(n_rows):
        for column in np.flatnonzero(free_of_slack[row] & open_columns):
            if column >= column_of[row]:
                break
            path = _other_way(free_of_slack, owner, open_columns, int(column), int(column_of[row]))
            if path:
                for moved, target in path:
                    owner[target], column_of[moved] = moved, target
                owner[column], column_of[row] = row, column
                break
        open_columns[column_of[row]] = False
    return [int(c) if c < n_columns else None for c in column_of[:n_rows]]


def _other_way(free_of_slack: np.ndarray, owner: np.ndarray, open_columns: np.ndarray, taken: int, left: int) -> list[tuple[int, int]]:
    """Moves (row, new column) that free ``taken`` and end in the column ``left``, or none."""
    came_from, queue = {taken: -1}, [taken]
    for column in queue:
        if column == left:
            break
        for target in np.flatnonzero(free_of_slack[owner[column]] & open_columns):
            if int(target) not in came_from:
                came_from[int(target)] = column
                queue.append(int(target))
    moves, at = [], left
    while at in came_from and came_from[at] >= 0:
        moves.append((int(owner[came_from[at]]), at))
        at = came_from[at]
    return moves
