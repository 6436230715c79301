"""Border following and rectangle fitting on one photo's mask.

Borders follow Suzuki and Abe (1985): blobs are 8-connected lit pixels, holes
4-connected unlit regions inside a blob. Each border is the closed chain of its
border pixels' centres; only the points where the chain turns are kept.
"""

from __future__ import annotations

import numpy as np

from shelfscope.functions.pixels import runs_to_mask

# The eight neighbours, counterclockwise on screen (y grows downwards),
# starting with the right-hand one.
_DY = (0, -1, -1, -1, 0, 1, 1, 1)
_DX = (1, 1, 0, -1, -1, -1, 0, 1)


def _follow(f: list, p: int, p2: int, nbd: int, off: tuple, direction: dict) -> list[int]:
    """Follow one border from flat index ``p``, entering from neighbour ``p2``.

    ``f`` is the padded mask flattened row by row (a plain list, for fast
    scalar access); ``off`` holds the flat offsets of the eight neighbours and
    ``direction`` maps an offset back to its neighbour number. Pixels on the
    border are relabelled as the algorithm prescribes: ``-nbd`` when their
    right-hand neighbour is unlit, ``nbd`` when they were still unvisited.
    """
    start = direction[p2 - p]
    found = -1
    for k in range(8):
        d = (start - k) & 7
        if f[p + off[d]] != 0:
            found = d
            break
    if found < 0:
        f[p] = -nbd
        return [p]
    p1 = p + off[found]
    p2, p3 = p1, p
    chain = []
    append = chain.append
    while True:
        d = direction[p2 - p3]
        right_zero = False
        for k in range(1, 9):
            dd = (d + k) & 7
            q = p3 + off[dd]
            if f[q] != 0:
                p4 = q
                break
            if dd == 0:
                right_zero = True
        if right_zero:
            f[p3] = -nbd
        elif f[p3] == 1:
            f[p3] = nbd
        append(p3)
        if p4 == p and p3 == p1:
            return chain
        p2, p3 = p3, p4


def _turning_points(chain: np.ndarray) -> np.ndarray:
    pts = np.asarray(chain, dtype=np.int32)
    if len(pts) < 3:
        return pts
    step_in = pts - np.roll(pts, 1, axis=0)
    step_out = np.roll(pts, -1, axis=0) - pts
    turns = (step_in != step_out).any(axis=1)
    if not turns.any():
        return pts[:1]
    return pts[turns]


def trace_borders(ys, x_lo, x_hi, height: int, width: int):
    """All outer and hole borders of a mask given as runs.

    Returns a list of (is_hole, points) in discovery order, which is the raster
    order of each border's first pixel with an outer border before a hole
    border. ``points`` is an (n, 2) array of (x, y) turning points.
    """
    if len(ys) == 0:
        return []
    # Trace inside the runs' bounding box: unlit space beyond it adds nothing.
    ys, x_lo, x_hi = np.asarray(ys), np.asarray(x_lo), np.asarray(x_hi)
    top, left = int(ys.min()), int(x_lo.min())
    ys, x_lo, x_hi = ys - top, x_lo - left, x_hi - left
    height, width = int(ys.max()) + 1, int(x_hi.max()) + 1
    stride = width + 2
    f = runs_to_mask(ys, x_lo, x_hi, height, width, pad=1).ravel().tolist()
    off = tuple(dy * stride + dx for dy, dx in zip(_DY, _DX))
    direction = {o: k for k, o in enumerate(off)}
    order = np.lexsort((np.asarray(x_lo), np.asarray(ys)))
    borders = []
    nbd = 1
    for idx in order:
        row = (int(ys[idx]) + 1) * stride
        a = row + int(x_lo[idx]) + 1
        b = row + int(x_hi[idx]) + 1
        # Only run ends can start a border: an outer border starts where the
        # left neighbour is unlit, a hole border where the right one is.
        if f[a] == 1:
            nbd += 1
            borders.append((False, _follow(f, a, a - 1, nbd, off, direction)))
        elif a == b and f[a] >= 1:
            nbd += 1
            borders.append((True, _follow(f, a, a + 1, nbd, off, direction)))
        if b > a and f[b] >= 1:
            nbd += 1
            borders.append((True, _follow(f, b, b + 1, nbd, off, direction)))
    out = []
    for is_hole, chain in borders:
        flat = np.asarray(chain, dtype=np.int64)
        rows, cols = np.divmod(flat, stride)
        pts = _turning_points(np.stack([rows, cols], axis=1))
        out.append((is_hole, np.stack([pts[:, 1] - 1 + left, pts[:, 0] - 1 + top], axis=1)))
    return out


def polygon_area(points: np.ndarray) -> float:
    """Unsigned shoelace area of a closed polygon of (x, y) points."""
    if len(points) < 3:
        return 0.0
    x = points[:, 0].astype(np.int64)
    y = points[:, 1].astype(np.int64)
    return abs(int((x * np.roll(y, -1) - np.roll(x, -1) * y).sum())) / 2.0


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Monotone-chain convex hull, counterclockwise in (x, y) terms."""
    pts = np.unique(np.asarray(points, dtype=np.int64), axis=0)
    if len(pts) <= 2:
        return pts
    pts = pts[np.lexsort((pts[:, 1], pts[:, 0]))]

    def half(seq):
        out = []
        for p in seq:
            while len(out) >= 2:
                o, a = out[-2], out[-1]
                if (a[0] - o[0]) * (p[1] - o[1]) - (a[1] - o[1]) * (p[0] - o[0]) > 0:
                    break
                out.pop()
            out.append(p)
        return out

    lower = half(pts)
    upper = half(pts[::-1])
    return np.asarray(lower[:-1] + upper[:-1], dtype=np.int64)


def min_area_rect(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest enclosing rotated rectangle (rotating calipers).

    Returns a (4, 2) float array in no particular order.
    """
    hull = convex_hull(points).astype(np.float64)
    if len(hull) == 1:
        return np.repeat(hull, 4, axis=0)
    if len(hull) == 2:
        return np.array([hull[0], hull[0], hull[1], hull[1]])
    edges = np.roll(hull, -1, axis=0) - hull
    norms = np.hypot(edges[:, 0], edges[:, 1])
    keep = norms > 0
    u = edges[keep] / norms[keep][:, None]
    v = np.stack([-u[:, 1], u[:, 0]], axis=1)
    pu = hull @ u.T
    pv = hull @ v.T
    areas = (pu.max(axis=0) - pu.min(axis=0)) * (pv.max(axis=0) - pv.min(axis=0))
    k = int(np.argmin(areas))
    ue, ve = u[k], v[k]
    a0, a1 = pu[:, k].min(), pu[:, k].max()
    b0, b1 = pv[:, k].min(), pv[:, k].max()
    return np.array([ue * a0 + ve * b0, ue * a1 + ve * b0, ue * a1 + ve * b1, ue * a0 + ve * b1])


def box_corners(points: np.ndarray) -> np.ndarray:
    """Truncated corners of the minimum-area rectangle in the canonical order.

    The corner with the largest y (smallest x on ties) comes first, then the
    others clockwise as seen on screen (y grows downwards).
    """
    corners = min_area_rect(points)
    cut = np.trunc(corners + 0.0).astype(np.int64)
    centre = corners.mean(axis=0)
    angle = np.arctan2(corners[:, 1] - centre[1], corners[:, 0] - centre[0])
    cyc = np.argsort(angle, kind="stable")
    first = min(range(4), key=lambda i: (-cut[i, 1], cut[i, 0]))
    pos = int(np.nonzero(cyc == first)[0][0])
    return cut[np.roll(cyc, -pos)]


def blob_stats(ys, x_lo, x_hi, width: int, labels: np.ndarray):
    """Per blob: smallest raster index, pixel count and bounding box."""
    ys = np.asarray(ys, dtype=np.int64)
    lo = np.asarray(x_lo, dtype=np.int64)
    hi = np.asarray(x_hi, dtype=np.int64)
    roots, inverse = np.unique(labels, return_inverse=True)
    k = len(roots)
    first = np.full(k, np.iinfo(np.int64).max)
    np.minimum.at(first, inverse, ys * width + lo)
    count = np.zeros(k, dtype=np.int64)
    np.add.at(count, inverse, hi - lo + 1)
    x_min = np.full(k, np.iinfo(np.int64).max)
    np.minimum.at(x_min, inverse, lo)
    x_max = np.full(k, -1)
    np.maximum.at(x_max, inverse, hi)
    y_min = np.full(k, np.iinfo(np.int64).max)
    np.minimum.at(y_min, inverse, ys)
    y_max = np.full(k, -1)
    np.maximum.at(y_max, inverse, ys)
    return first, count, x_min, x_max, y_min, y_max
