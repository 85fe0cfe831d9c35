"""Map cells that are small where points are dense and large elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DEPTH = 20


def grid_index(value: Column, half_width: float, depth: int = MAX_DEPTH) -> Column:
    """Which of the 2^depth equal cells between ``-half_width`` and
    ``half_width`` holds a value; one on a border belongs to the upper cell.

    Dividing may round a value over a border, so the index is set right by
    comparing with the borders themselves, which are exact."""
    width, cells = 2 * half_width / 2**depth, 2**depth
    near = F.floor(value / width)
    exact = near - F.when(value < near * width, 1).otherwise(0) + F.when(value >= (near + 1) * width, 1).otherwise(0)
    return F.least(exact + cells // 2, F.lit(cells - 1)).cast("long")


def adaptive_cells(points: DataFrame, layer: str, facet: str, limit: int = 50, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``layer``, ``depth``, ``lat_cell``, ``lon_cell``, ``facet``, ``n``: the
    points of each layer and facet in the cells of a quadtree.

    A layer starts as one cell around the globe.  A cell of more than ``limit``
    points is cut into four, down to ``max_depth``.  ``points`` has columns
    ``lat`` and ``lon``; points without a place on the globe are left out.

    Every point counts in its cell of each depth.  As counts only shrink on the
    way down, a cell is a leaf if it holds few enough points and the cell
    around it doesn't, which needs no pass for each depth.
    """
    inside = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    finest = (points.where(inside).select(layer, facet, grid_index(F.col("lat"), 90.0, max_depth).alias("y"), grid_index(F.col("lon"), 180.0, max_depth).alias("x"))
              .groupBy(layer, facet, "y", "x").agg(F.count(F.lit(1)).alias("n")))
    cells = (finest.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
             .select(layer, facet, "depth", "n", *(F.floor(F.col(c) / F.pow(F.lit(2), max_depth - F.col("depth"))).cast("long").alias(f"{c}_cell") for c in ("y", "x")))
             .groupBy(layer, "depth", "y_cell", "x_cell", facet).agg(F.sum("n").alias("n")))
    cell = Window.partitionBy(layer, "depth", "y_cell", "x_cell")
    around = Window.partitionBy(layer, "depth", F.floor(F.col("y_cell") / 2), F.floor(F.col("x_cell") / 2))
    leaf = ((F.col("points") <= limit) | (F.col("depth") == max_depth)) & ((F.col("depth") == 0) | (F.col("points_around") > limit))
    return (cells.withColumn("points_around", F.sum("n").over(around)).withColumn("points", F.sum("n").over(cell)).where(leaf)
            .select(layer, "depth", F.col("y_cell").alias("lat_cell"), F.col("x_cell").alias("lon_cell"), facet, "n"))
