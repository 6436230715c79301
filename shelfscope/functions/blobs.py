"""Product blobs of one photo's edges, and the areas inside all their borders.

A border runs through the centres of its pixels, so its area follows from the
2 x 2 pixel squares inside it: no border has to be followed.
"""

from __future__ import annotations

import numpy as np

from shelfscope.functions.pixels import connected, run_links


def spread(mask: np.ndarray, before: int, after: int, axis: int) -> np.ndarray:
    """Light up to ``before`` pixels before and ``after`` pixels behind each lit one along ``axis``."""
    out = mask.copy()
    lit, grown = np.moveaxis(mask, axis, 0), np.moveaxis(out, axis, 0)
    for k in range(1, before + 1):
        grown[:-k] |= lit[k:]
    for k in range(1, after + 1):
        grown[k:] |= lit[:-k]
    return out


def product_blobs(edges: np.ndarray, y0: int, x0: int, height: int, width: int,
                  kw: int = 6, kh: int = 3, grow: int = 3) -> np.ndarray:
    """The blobs that ``masks.product_mask`` makes of edges, cut out of the frame with all their pixels.

    ``edges`` is the part of a ``height`` x ``width`` frame that starts at row ``y0`` and column ``x0``.
    """
    h, w = edges.shape
    room_y, room_x = kh * (grow + 1), kw * (grow + 1)
    mask = np.pad(edges, ((min(y0, room_y), min(height - y0 - h, room_y)), (min(x0, room_x), min(width - x0 - w, room_x))))
    left, right, up, down = kw - 1 - kw // 2, kw // 2, kh - 1 - kh // 2, kh // 2
    wide = spread(spread(mask, left, right, 1), up, down, 0)
    closed = ~spread(~wide, left, right, 1)
    return spread(spread(closed, left * grow, right * grow, 1), up * grow, down * grow, 0)


def border_areas(mask: np.ndarray) -> tuple[int, int, float, float]:
    """Number of blobs and of holes, and the summed areas inside the borders of either.

    Blobs are 8-connected, holes 4-connected. Each 2 x 2 square is shared out by halves:
    to the blob if three or four of its pixels are lit, else to the unlit parts in it.
    What lies inside a border counts for it at any depth, so a part counts once
    for every blob border, and once for every hole border, around it.
    """
    lit = np.pad(mask, 1)
    width = lit.shape[1]
    opens = np.ones(lit.shape, dtype=bool)
    opens[:, 1:] = lit[:, 1:] != lit[:, :-1]
    starts = np.flatnonzero(opens)
    lengths = np.diff(starts, append=lit.size)
    ys, x_lo = np.divmod(starts, width)
    x_hi = x_lo + lengths - 1
    run_lit = lit.ravel()[starts]
    links = []
    for kind, reach in ((run_lit, 1), (~run_lit, 0)):
        runs = np.nonzero(kind)[0]
        links.append(runs[np.stack(run_links(ys[runs], x_lo[runs], x_hi[runs], width, reach))])
    part = connected(len(ys), *np.concatenate(links, axis=1))

    # Lit parts are numbered above all unlit ones; part 0 is the space around all blobs.
    number = part + len(part) * run_lit
    at = np.repeat(number, lengths).reshape(lit.shape)

    def squares(combine, a):
        across = combine(a[:, :-1], a[:, 1:])
        return combine(across[:-1], across[1:])

    n_lit = squares(np.add, lit.astype(np.int8))
    unlit = squares(np.maximum, np.where(lit, -1, at))
    halves = np.concatenate([squares(np.minimum, at).ravel(),
                             np.where(n_lit >= 3, squares(np.maximum, at), unlit).ravel()])
    area = np.bincount(halves, minlength=2 * len(part)) / 2

    # The pixel left of a part's first one belongs to the part around it.
    first = np.nonzero(part == np.arange(len(part)))[0][1:]
    depth, around = np.zeros(len(first), dtype=np.int64), first
    while around.any():
        depth += around > 0
        around = np.where(around > 0, part[around - 1], 0)
    inside = area[number[first]]
    blobs = int(run_lit[first].sum())
    return (blobs, len(first) - blobs, float((inside * ((depth + 1) // 2)).sum()), float((inside * (depth // 2)).sum()))
