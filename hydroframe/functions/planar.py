"""Planar geometry on the vertices of one or two outlines, as arrays.

For steps that compare the segments of an outline with each other, which column expressions cannot do
without pairing all of them. A task holds one or two outlines at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Pairs of segments, or of segments and slabs, that are looked at together.
CHUNK = 2_000_000


class Segments(NamedTuple):
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    def take(self, at: np.ndarray) -> Segments:
        return Segments(*(c[at] for c in self))

    def join(self, other: Segments) -> Segments:
        return Segments(*map(np.concatenate, zip(self, other)))


def ring_segments(x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> tuple[Segments, np.ndarray]:
    """Segments between consecutive vertices of each ring, and the numbers of their rings."""
    ring = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(ring[1:] == ring[:-1])
    return Segments(x[at], y[at], x[at + 1], y[at + 1]), ring[at]


def meeting_boxes(s: Segments) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each pair of segments whose bounding boxes meet, once, in chunks."""
    left, right = np.minimum(s.x1, s.x2), np.maximum(s.x1, s.x2)
    low, high = np.minimum(s.y1, s.y2), np.maximum(s.y1, s.y2)
    order = np.argsort(left, kind="stable")
    after = np.searchsorted(left[order], right[order], "right") - np.arange(len(order)) - 1
    ends = np.cumsum(after)
    start = 0
    while start < len(order):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK, "right")))
        count = after[start:stop]
        first = np.repeat(np.arange(start, stop), count)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
        a, b = order[first], order[second]
        near = (low[a] <= high[b]) & (low[b] <= high[a])
        yield a[near], b[near]
        start = stop


def _side(s: Segments, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """1, 0 or -1 for points left of, on and right of the lines through segments; exact."""
    a, b = (s.x2 - s.x1) * (y - s.y1), (s.y2 - s.y1) * (x - s.x1)
    ends = (x == s.x1) & (y == s.y1) | (x == s.x2) & (y == s.y2)
    side = np.where(ends, 0.0, np.sign(a - b))
    for i in np.flatnonzero(~ends & (np.abs(a - b) <= 1e-15 * (np.abs(a) + np.abs(b)))):
        x1, y1, x2, y2, px, py = (Fraction(float(v[i])) for v in (*s, x, y))
        exact = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        side[i] = (exact > 0) - (exact < 0)
    return side


def crossing_pairs(s: Segments) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of segments that have one point in common which is an end of neither."""
    for a, b in meeting_boxes(s):
        p, q = s.take(a), s.take(b)
        crossed = _side(p, q.x1, q.y1) * _side(p, q.x2, q.y2) < 0
        a, b, p, q = a[crossed], b[crossed], p.take(crossed), q.take(crossed)
        crossed = _side(q, p.x1, p.y1) * _side(q, p.x2, p.y2) < 0
        yield a[crossed], b[crossed]


def _at(s: Segments, x: np.ndarray) -> np.ndarray:
    return s.y1 + (x - s.x1) * (s.y2 - s.y1) / (s.x2 - s.x1)


def shared_area(a: Segments, b: Segments) -> float:
    """Area of the points that both closed shapes enclose an odd number of times.

    The plane is cut into upright slabs at every vertex and crossing. Within a slab no segments cross, so
    the area between two of them is the slab's width times their distance in its middle.
    """
    both = a.join(b)
    cuts = [both.x1]
    for i, j in crossing_pairs(both):
        p, q = both.take(i), both.take(j)
        dx, dy, ex, ey = p.x2 - p.x1, p.y2 - p.y1, q.x2 - q.x1, q.y2 - q.y1
        cuts.append(p.x1 + dx * ((q.x1 - p.x1) * ey - (q.y1 - p.y1) * ex) / (dx * ey - dy * ex))
    left, right = max(a.x1.min(), b.x1.min()), min(a.x1.max(), b.x1.max())
    cuts = np.unique(np.clip(np.concatenate(cuts), left, max(left, right)))
    middle, width = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    of_b = np.repeat([False, True], [len(a.x1), len(b.x1)])
    first = np.searchsorted(middle, np.minimum(both.x1, both.x2))
    last = np.searchsorted(middle, np.maximum(both.x1, both.x2))
    crossed = np.cumsum(np.bincount(first, minlength=len(cuts)) - np.bincount(last, minlength=len(cuts)))
    ends, area, start = np.cumsum(crossed[: len(middle)]), 0.0, 0
    while start < len(middle):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK, "right")))
        begin, end = np.clip(first, start, stop), np.clip(last, start, stop)
        count = end - begin
        segment = np.repeat(np.arange(len(count)), count)
        slab = begin[segment] + np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
        y = _at(both.take(segment), middle[slab])
        order = np.lexsort((y, slab))
        y, slab, odd_b = y[order], slab[order], of_b[segment][order]
        # shapes are closed, so each is left again before the next slab begins
        inside = (np.cumsum(odd_b) % 2 == 1) & (np.cumsum(~odd_b) % 2 == 1)
        at = np.flatnonzero(inside[:-1])
        area += float(((y[at + 1] - y[at]) * width[slab[at]]).sum())
        start = stop
    return area


def _apart(x: np.ndarray, y: np.ndarray, i: int, j: int) -> np.ndarray:
    """Distances of the vertices between ``i`` and ``j`` to the straight segment from ``i`` to ``j``."""
    px, py = x[i + 1 : j] - x[i], y[i + 1 : j] - y[i]
    dx, dy = x[j] - x[i], y[j] - y[i]
    length = dx * dx + dy * dy
    along = np.clip((px * dx + py * dy) / length, 0, 1) if length else 0
    return np.hypot(px - along * dx, py - along * dy)


def simplify_ring(x: np.ndarray, y: np.ndarray, limit: float) -> list[int]:
    """Positions of the vertices to keep so that no dropped one is farther than ``limit`` from the line drawn instead.

    The farthest vertices are kept until all others are near enough (Douglas and Peucker). Then every vertex that the ones
    kept later have made needless is dropped. At least three different points stay; a ring with fewer stays as it is.
    """
    points = list(zip(x.tolist(), y.tolist()))
    if len(set(points)) < 3:
        return list(range(len(points)))
    last = len(points) - 1
    far = int(np.hypot(x - x[0], y - y[0]).argmax())
    off = np.abs((x - x[0]) * (y[far] - y[0]) - (y - y[0]) * (x[far] - x[0]))
    off[[p in (points[0], points[far]) for p in points]] = -1
    keep = {0, far, int(off.argmax()), last}
    corners = sorted(keep)
    todo = list(zip(corners, corners[1:]))
    while todo:
        i, j = todo.pop()
        apart = _apart(x, y, i, j)
        if len(apart) and apart.max() > limit:
            split = i + 1 + int(apart.argmax())
            keep.add(split)
            todo += [(i, split), (split, j)]
    kept, dropped = sorted(keep), True
    seen = Counter(points[k] for k in kept)
    while dropped:
        dropped, k = False, 1
        while k < len(kept) - 1:
            point = points[kept[k]]
            needed = seen[point] == 1 and len(seen) == 3
            if needed or _apart(x, y, kept[k - 1], kept[k + 1]).max() > limit:
                k += 1
                continue
            seen[point] -= 1
            seen += Counter()  # forget points that are gone
            del kept[k]
            dropped = True
    return kept
