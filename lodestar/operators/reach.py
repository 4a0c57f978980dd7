"""What lies within reach of many observers while each of them was watching, without comparing all pairs.

Observers are halved until they stand close together. What lies within reach of a whole group is
settled for all of them at once, by its dates alone; only what lies near the edge of
their reach goes on to the halves. So the work for each observer grows far slower than the events around it.
"""

from __future__ import annotations

import numpy as np

#: Most pairs of an observer and an event that are compared in one go.
PAIRS = 1 << 17


def greatest_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The greatest of ``values[start:end]`` for many ranges at once, -inf for empty ones."""
    found, size, span = np.full(len(start), -np.inf), end - start, 1
    while span <= size.max(initial=0):  # values now holds the greatest of each ``span`` neighbours
        rows = np.flatnonzero((size >= span) & (size < 2 * span))
        found[rows] = np.maximum(values[start[rows]], values[end[rows] - span])
        values, span = np.maximum(values[:-span], values[span:]), 2 * span
    return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Straight distances of all rows of ``a`` to all rows of ``b``."""
    return np.sqrt(sum((a[:, [k]] - b[:, k]) ** 2 for k in range(a.shape[1])))


def pairs_within(a: np.ndarray, b: np.ndarray, reach: float) -> np.ndarray:
    """Which rows of ``b`` are within ``reach`` of each row of ``a``, from one product of matrices."""
    product = np.column_stack([a, np.ones(len(a))]) @ np.column_stack([b, -(b ** 2).sum(1) / 2]).T
    return product >= ((a ** 2).sum(1, keepdims=True) - reach ** 2) / 2


def halves(rows: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` cut in two where their values ``x`` lie widest apart."""
    order = np.argpartition(x[:, np.ptp(x, axis=0).argmax()], len(rows) // 2)
    return rows[order[: len(rows) // 2]], rows[order[len(rows) // 2:]]


def middle(x: np.ndarray) -> np.ndarray:
    return (x.min(0, keepdims=True) + x.max(0, keepdims=True)) / 2


def events_within(x: np.ndarray, first: np.ndarray, last: np.ndarray, places: np.ndarray, days: np.ndarray, sizes: np.ndarray, reach: float):
    """Per observer at ``x``: number, greatest size and last day of the events within ``reach`` from day ``first`` to ``last``.

    Events are in order of their days. Without any, the size is -inf and the day the least integer."""
    never = np.iinfo(np.int64).min
    count, greatest, latest = np.zeros(len(x), np.int64), np.full(len(x), -np.inf), np.full(len(x), never)

    def add(rows: np.ndarray, n: np.ndarray, size: np.ndarray, day: np.ndarray) -> None:
        count[rows] += n
        greatest[rows], latest[rows] = np.maximum(greatest[rows], size), np.maximum(latest[rows], day)

    waiting = [(np.arange(len(x)), np.arange(len(places)))] if len(x) else []
    while waiting:
        rows, near = waiting.pop()
        centre = middle(x[rows])
        radius, apart = distances(centre, x[rows]).max(), distances(centre, places[near])[0]
        if len(shared := near[apart <= reach - radius]):
            start, end = np.searchsorted(days[shared], first[rows]), np.searchsorted(days[shared], last[rows], "right")
            some = end > start
            rows_met, start, end = rows[some], start[some], end[some]
            add(rows_met, end - start, greatest_between(sizes[shared], start, end), days[shared[end - 1]])
        edge = near[(apart > reach - radius) & (apart <= reach + radius)] if radius > 0 else near[:0]
        if len(rows) * len(edge) > PAIRS:
            waiting += [(half, edge) for half in halves(rows, x[rows])]
        elif len(edge):
            met = pairs_within(x[rows] - centre, places[edge] - centre, reach)
            met &= (days[edge] >= first[rows, None]) & (days[edge] <= last[rows, None])
            some = met.any(1)
            rows_met, met, by_size = rows[some], met[some], np.argsort(-sizes[edge])
            add(rows_met, met.sum(1), sizes[edge[by_size[met[:, by_size].argmax(1)]]], days[edge[len(edge) - 1 - met[:, ::-1].argmax(1)]])
    return count, greatest, latest


def nearest_within(x: np.ndarray, first: np.ndarray, last: np.ndarray, places: np.ndarray, days: np.ndarray, reach: float) -> np.ndarray:
    """Per observer at ``x``: how near the nearest event from day ``first`` to ``last`` is; infinite if none is within ``reach``.

    Events are in order of their days. A group keeps only those that can be nearest to one of its observers."""
    nearest = np.full(len(x), np.inf)
    waiting = [(np.arange(len(x)), np.arange(len(places)))]
    while waiting:
        rows, near = waiting.pop()
        if len(rows) * len(near) <= PAIRS:
            met = (days[near] >= first[rows, None]) & (days[near] <= last[rows, None])
            nearest[rows] = np.where(met, distances(x[rows], places[near]), np.inf).min(1, initial=np.inf)
            continue
        centre = middle(x[rows])
        off, apart = distances(centre, x[rows])[0], distances(centre, places[near])[0]
        start, end = np.searchsorted(days[near], first[rows]), np.searchsorted(days[near], last[rows], "right")
        bound = off - greatest_between(-apart, start, end)
        if not off.any():
            nearest[rows] = bound
            continue
        open_ = np.isfinite(bound)
        rows, off, bound = rows[open_], off[open_], np.minimum(bound[open_], reach)
        if len(rows) > 1:
            near = near[apart <= (bound + off).max() * (1 + 1e-12)]
            waiting += [(half, near) for half in halves(rows, np.column_stack([x[rows], bound]))]
        elif len(rows):
            waiting.append((rows, near))
    return np.where(nearest <= reach, nearest, np.inf)
