"""Outlines a reviewer sees on a photo, as rows rather than painted pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Layer styles: bars and the shelf rectangle in red, 2 px; products in green, 1 px.
STYLES = {"bar": ("red", 2), "shelf": ("red", 2), "product": ("green", 1)}


def _styled(df: DataFrame, layer: str) -> DataFrame:
    colour, thickness = STYLES[layer]
    return df.select("file_id", F.lit(layer).alias("layer"), F.col("shape_id").cast("int"), "points",
                     F.lit(colour).alias("colour"), F.lit(thickness).alias("thickness"))


def annotate(verdicts: DataFrame, bars: DataFrame, product_borders: DataFrame) -> DataFrame:
    """One row per outline: bars and shelf for photos with coordinates, products for flag 1.

    ``shape_id`` numbers a photo's shapes from 0 within each layer in
    contour_id order.
    """
    drawn = verdicts.filter(F.col("x1").isNotNull())
    order = Window.partitionBy("file_id").orderBy("contour_id")
    bar_rows = (bars.join(drawn.select("file_id"), "file_id", "left_semi")
                .withColumn("shape_id", F.row_number().over(order) - 1)
                .withColumnRenamed("corners", "points"))
    def pt(x, y):
        return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))

    shelf_rows = drawn.select("file_id", F.lit(0).alias("shape_id"),
                              F.array(pt("x1", "y1"), pt("x1", "y2"), pt("x2", "y2"), pt("x2", "y1"))
                              .alias("points"))
    usable = verdicts.filter(F.col("flag") == 1).select("file_id")
    product_rows = (product_borders.join(usable, "file_id", "left_semi")
                    .withColumn("shape_id", F.row_number().over(order) - 1))
    return (_styled(bar_rows, "bar").unionByName(_styled(shelf_rows, "shelf"))
            .unionByName(_styled(product_rows, "product")))
