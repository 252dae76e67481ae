"""Comparing DataFrame results with expected rows, order-insensitively."""

from __future__ import annotations

import math


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 6):.6f}")
    return (2, repr(v))


def rows_of(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, tol: float = 1e-9):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"row {i} col {j}: {a} != {e}"
            else:
                assert x == y, f"row {i} col {j}: {a} != {e}"
