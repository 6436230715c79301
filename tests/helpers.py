"""Small builders for photos and masks that tests paint themselves."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.tables import PHOTO_FILES

BACKGROUND = (40, 40, 40)
ORANGE = (0, 128, 255)
WHITE = (255, 255, 255)
BLACK = (0, 0, 0)


def frame(width: int = 320, height: int = 240, colour=BACKGROUND) -> np.ndarray:
    img = np.empty((height, width, 3), dtype=np.uint8)
    img[:] = colour
    return img


def paint(img: np.ndarray, x: int, y: int, w: int, h: int, colour) -> np.ndarray:
    img[y:y + h, x:x + w] = colour
    return img


def bars(tops, w: int = 240, h: int = 14, x: int = 40, width: int = 320, height: int = 240) -> np.ndarray:
    img = frame(width, height)
    for t in tops:
        paint(img, x, t, w, h, ORANGE)
    return img


def qr_markers(img: np.ndarray, x0: int = 296, y0: int = 0, count: int = 3) -> np.ndarray:
    """Paint a white patch with ``count`` concentric finder markers at its corners."""
    paint(img, x0, y0, 23, 23, WHITE)
    for mx, my in [(x0 + 1, y0 + 1), (x0 + 15, y0 + 1), (x0 + 1, y0 + 15)][:count]:
        paint(img, mx, my, 7, 7, BLACK)
        paint(img, mx + 1, my + 1, 5, 5, WHITE)
        paint(img, mx + 2, my + 2, 3, 3, BLACK)
    return img


def files_df(spark: SparkSession, images: dict[int, np.ndarray | tuple]) -> DataFrame:
    """A photo_files-shaped DataFrame; a tuple value is (height, width, channels, bytes)."""
    rows = []
    for fid, img in images.items():
        if isinstance(img, tuple):
            h, w, c, data = img
        else:
            h, w = img.shape[:2]
            c = 1 if img.ndim == 2 else img.shape[2]
            data = np.ascontiguousarray(img).tobytes()
        mode = {1: 0, 3: 16, 4: 24}.get(c, -1)
        rows.append((fid, f"test/{fid}.png", h, w, c, mode, bytearray(data)))
    return spark.createDataFrame(rows, PHOTO_FILES)


def dense(runs: DataFrame, height: int, width: int) -> np.ndarray:
    out = np.zeros((height, width), dtype=bool)
    for r in runs.collect():
        out[r.y, r.x_lo:r.x_hi + 1] = True
    return out


def dilate_dense(mask: np.ndarray, kw: int = 6, kh: int = 3) -> np.ndarray:
    """Brute-force dilation: lit iff some (x+dx, y+dy) in the window is lit."""
    h, w = mask.shape
    ax, ay = kw // 2, kh // 2
    out = np.zeros_like(mask)
    for dy in range(-ay, kh - ay):
        for dx in range(-ax, kw - ax):
            src = np.zeros_like(mask)
            ys = slice(max(0, -dy), min(h, h - dy))
            xs = slice(max(0, -dx), min(w, w - dx))
            yt = slice(max(0, dy), min(h, h + dy))
            xt = slice(max(0, dx), min(w, w + dx))
            src[ys, xs] = mask[yt, xt]
            out |= src
    return out


def erode_dense(mask: np.ndarray, kw: int = 6) -> np.ndarray:
    """Brute-force erosion: lit iff every in-frame (x+dx, y) of the window is lit."""
    h, w = mask.shape
    ax = kw // 2
    out = np.ones_like(mask)
    for dx in range(-ax, kw - ax):
        src = np.ones_like(mask)
        xs = slice(max(0, -dx), min(w, w - dx))
        xt = slice(max(0, dx), min(w, w + dx))
        src[:, xs] = mask[:, xt]
        out &= src
    return out


def shoelace(points) -> float:
    n = len(points)
    if n < 3:
        return 0.0
    s = sum(points[i][0] * points[(i + 1) % n][1] - points[(i + 1) % n][0] * points[i][1] for i in range(n))
    return math.fabs(s) / 2.0


def normalise(value, digits: int = 9):
    """A comparable form of one result value from Spark or DuckDB."""
    import datetime as dt
    import decimal
    if isinstance(value, float):
        return None if value != value else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def sorted_rows(rows, digits: int = 9):
    keyed = [tuple(normalise(v, digits) for v in r) for r in rows]
    return sorted(keyed, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                             for v in r))


def duck(base: str, tables: list[str]):
    """A DuckDB connection with each named table of ``base`` as a view."""
    import os

    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


def assert_same(spark_df, con, sql: str, digits: int = 9):
    want = sorted_rows(con.execute(sql).fetchall(), digits)
    got = sorted_rows(spark_df.collect(), digits)
    assert len(got) == len(want)
    assert got == want
