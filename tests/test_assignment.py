from itertools import permutations

import numpy as np

from tessera.functions.assignment import best_assignment


def test_equals_trying_every_assignment():
    rng = np.random.default_rng(3)
    for _ in range(300):
        rows, columns = rng.integers(1, 6, 2)
        values = rng.integers(0, 4, (rows, columns))
        places = [*range(columns), *[columns] * max(0, rows - columns)]
        total = lambda order: sum(values[r, c] for r, c in enumerate(order) if c < columns)
        best = min(set(permutations(places, int(rows))), key=lambda order: (-total(order), order))
        assert best_assignment(values) == [c if c < columns else None for c in best]


def test_hundreds_of_labels():
    rng = np.random.default_rng(4)
    for n in (25, 200):
        order = rng.permutation(n)
        values = rng.integers(0, 50, (n, n))
        values[np.arange(n), order] = 1000
        assert best_assignment(values) == order.tolist()
    assert best_assignment(np.zeros((200, 200), int)) == list(range(200))
