"""What changed between successive deliveries of the same scene, tile by tile.

Deliveries are compared by the block sums of a raster pass, about a hundredth of the
size of the pixels.  Tiles meet in an equi-join on file name, version and position, so
a scene that is delivered very often is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import tiles as t

#: Block sums that differ by more than this have changed: one unit for each of the block's pixels.
CHANGED = t.FACTOR**2


def delivery_versions(status: DataFrame) -> DataFrame:
    """``source, scene_id, file_name, version, per_row`` of usable deliveries whose file name has several.

    ``status`` is :func:`tessera.operators.tiles.scene_status` with the ``source`` of each
    row.  Versions count from 1 by ``modified``, then source, then key.  Only these
    small rows are sorted within a file name.
    """
    same_name = Window.partitionBy("file_name")
    version = F.row_number().over(same_name.orderBy("modified", "source", "scene_id"))
    usable = status.where("reason is null or reason = 'superseded'")
    numbered = usable.select("*", version.alias("version"), F.count(F.lit(1)).over(same_name).alias("n"))
    return numbered.where("n > 1").select("source", "scene_id", "file_name", "version", (F.col("width") / t.TILE).cast("int").alias("per_row"))


def tile_changes(tiles: DataFrame, versions: DataFrame) -> DataFrame:
    """``file_name, version, tile_row, tile_col, n_changed, mean_change`` against the version before.

    ``tiles`` has ``source, scene_id, tile_no, blocks``.  Positions that only one of two
    successive versions holds are left out.
    """
    position = [(F.col("tile_no") / F.col("per_row")).cast("int").alias("tile_row"), (F.col("tile_no") % F.col("per_row")).alias("tile_col")]
    placed = tiles.join(versions, ["source", "scene_id"]).select("file_name", "version", *position, "blocks")
    before = placed.select("file_name", (F.col("version") + 1).alias("version"), "tile_row", "tile_col", F.col("blocks").alias("before"))
    steps = F.zip_with("blocks", "before", lambda new, old: new - old)
    pairs = placed.join(before, ["file_name", "version", "tile_row", "tile_col"]).select("file_name", "version", "tile_row", "tile_col", steps.alias("steps"))
    return pairs.select(
        "file_name", "version", "tile_row", "tile_col",
        F.size(F.filter("steps", lambda step: F.abs(step) > CHANGED)).alias("n_changed"),
        (_total(F.col("steps")) / t.TILE**2).alias("mean_change"),
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, value: total + value)
