"""Likely causes of an abnormal verdict, from measures the audit already has.

The shelf rules only say that a photo is abnormal. The causes a reviewer
picks from (reason codes 1 to 7) leave traces in cheap per-photo measures:
brightness, glare, frame size, how much orange is visible, square QR
markers without a full code, and how many bars were found. The rules below
are checked in order and the first match names the cause; all are column
expressions over one row per photo.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reason codes of the review form that an automatic cause can name.
PARTIAL_SHELF, GLARE, DARK, LOW_RESOLUTION, NOT_A_SHELF, OBSTRUCTION, QR_UNREADABLE = 1, 2, 3, 4, 5, 6, 7


@dataclass(frozen=True)
class CauseRules:
    dark_mean_v: float = 60.0          # mean V below this: too little light
    glare_share: float = 0.10          # more near-white pixels than this: reflection
    min_pixels: int = 320 * 240        # fewer pixels than this: low resolution
    min_orange_share: float = 0.01     # less orange than this: no shelf in view


def cause_code(r: CauseRules = CauseRules()) -> Column:
    """Reason code of an abnormal photo; NULL when the file cannot be read."""
    pixels = F.col("height").cast("long") * F.col("width").cast("long")
    return (F.when(~F.col("readable"), F.lit(None))
            .when((F.col("qr_markers") > 0) & ~F.col("has_qr"), QR_UNREADABLE)
            .when(F.col("mean_v") < r.dark_mean_v, DARK)
            .when(F.col("glare_share") > r.glare_share, GLARE)
            .when(pixels < r.min_pixels, LOW_RESOLUTION)
            .when(F.col("orange_share") < r.min_orange_share, NOT_A_SHELF)
            .when(F.col("n_bars") == 0, OBSTRUCTION)
            .otherwise(PARTIAL_SHELF).cast("int"))


def abnormal_causes(measures: DataFrame, r: CauseRules = CauseRules()) -> DataFrame:
    """Rows of ``measures`` with flag 3 and their ``reason_code``.

    ``measures`` has one row per photo with file_id, readable, flag, n_bars,
    height, width, mean_v, glare_share, orange_share, qr_markers and has_qr.
    """
    return measures.filter(F.col("flag") == 3).withColumn("reason_code", cause_code(r))
