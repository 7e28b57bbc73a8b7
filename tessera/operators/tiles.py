"""Scene validation, tiling and per-tile image features.

Flow: scene rows -> status (accepted, ``no_raster``, ``bad_size``,
``superseded``) -> tiles -> intensity -> block sums -> ternary difference
features -> hexadecimal signature.

Rasters and pixels never cross a shuffle.  :func:`raster_pass` reads the raster
column once: the task that holds a raster measures its length, names its tiles and
takes from each what the job asks for, from its corner pixel to its signature, in
vectorised steps.  So a tile leaves the scan as one small row.  Pixel rows
(:func:`tile_intensities`, :func:`scene_pixels`) exist only for per-pixel results, and
:func:`block_sums` gives the sums of a raster pass from any pixel table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TILE = 500  # tile edge in pixels
FACTOR = 10  # default downscale factor: 500 / 10 = 50 blocks per edge
CHUNK = 38  # features per signature character at the default resolution

SCENE_COLUMNS = ("scene_id", "path", "file_name", "modified", "height", "width")

PIXEL_SCHEMA = T.StructType(
    [
        T.StructField("scene_id", T.LongType()),
        T.StructField("tile_no", T.IntegerType()),
        T.StructField("row_in", T.IntegerType()),
        T.StructField("col_in", T.IntegerType()),
        T.StructField("r", T.IntegerType()),
        T.StructField("g", T.IntegerType()),
        T.StructField("b", T.IntegerType()),
        T.StructField("ir", T.IntegerType()),
    ]
)


def _size_ok(height: Column, width: Column, n_bytes: Column, tile: int) -> Column:
    return (
        (height > 0)
        & (width > 0)
        & (F.pmod(height, F.lit(tile)) == 0)
        & (F.pmod(width, F.lit(tile)) == 0)
        & (n_bytes == height.cast("bigint") * width.cast("bigint") * F.lit(4))
    )


def scene_status(scenes: DataFrame, tile: int = TILE, carry: tuple[str, ...] = ()) -> DataFrame:
    """``scene_id, path, file_name, modified, height, width, reason`` for every scene row.

    ``reason`` is NULL for an accepted row, else the first that applies:
    ``no_raster``, ``bad_size`` (sides not positive multiples of ``tile`` or a
    raster of the wrong length), ``superseded`` (another valid row of the same
    file name has a later ``modified``, or the same and a larger ``scene_id``).
    Only metadata is shuffled, once.  ``scenes`` has the rasters, or their lengths as
    ``n_bytes`` if a :func:`raster_pass` has measured them already.  ``carry``
    names further small columns to keep.
    """
    columns = [*SCENE_COLUMNS, *carry]
    measured = F.col("n_bytes") if "n_bytes" in scenes.columns else F.octet_length("raster")
    meta = scenes.select(*columns, measured.alias("n_bytes"))
    early = F.when(F.col("n_bytes").isNull(), F.lit("no_raster")).when(
        ~_size_ok(F.col("height"), F.col("width"), F.col("n_bytes"), tile), F.lit("bad_size")
    )
    usable = F.when(F.col("early").isNull(), F.struct("modified", "scene_id"))
    latest = F.max(usable).over(Window.partitionBy("file_name"))
    meta = meta.select("*", early.alias("early")).select("*", latest["scene_id"].alias("kept_id"))
    reason = F.coalesce(F.col("early"), F.when(F.col("kept_id") != F.col("scene_id"), F.lit("superseded")))
    return meta.select(*columns, reason.alias("reason"))


def scene_rejects(status: DataFrame) -> DataFrame:
    """``scene_id, path, reason`` of every row the image jobs cannot use."""
    return status.where(F.col("reason").isNotNull()).select("scene_id", "path", "reason")


def accepted_scenes(status: DataFrame, tile: int = TILE) -> DataFrame:
    """``scene_id, file_name, height, width, n_tiles`` of the accepted rows."""
    n_tiles = (F.col("height") / F.lit(tile)).cast("int") * (F.col("width") / F.lit(tile)).cast("int")
    return status.where(F.col("reason").isNull()).select(
        "scene_id", "file_name", "height", "width", n_tiles.alias("n_tiles")
    )


def tile_grid(accepted: DataFrame, tile: int = TILE) -> DataFrame:
    """``tile, scene_id, tile_no, tile_row, tile_col``: the tiles of accepted scenes, row-major.

    Tile ``n`` of file ``f`` is named ``f-n``; built from metadata alone.
    """
    per_row = (F.col("width") / F.lit(tile)).cast("int")
    tiles = accepted.select("scene_id", "file_name", per_row.alias("per_row"),
                            F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile_no"))
    return tiles.select(
        F.concat_ws("-", F.col("file_name"), F.col("tile_no").cast("string")).alias("tile"),
        "scene_id",
        F.col("tile_no").cast("int").alias("tile_no"),
        (F.col("tile_no") / F.col("per_row")).cast("int").alias("tile_row"),
        F.pmod(F.col("tile_no"), F.col("per_row")).cast("int").alias("tile_col"),
    )


def valid_rasters(scenes: DataFrame, tile: int = TILE) -> DataFrame:
    """``scene_id, height, width, raster`` of rows whose raster fits their size (row-local test)."""
    ok = F.col("raster").isNotNull() & _size_ok(F.col("height"), F.col("width"), F.octet_length("raster"), tile)
    return scenes.where(ok).select("scene_id", "height", "width", "raster")


def scene_pixels(rasters: DataFrame, tile: int = TILE) -> DataFrame:
    """``scene_id, tile_no, row_in, col_in, r, g, b, ir``: one row per pixel of every tile.

    The raster bytes are viewed as a (height, width, 4) array and cut into
    tiles in the task that read them; one Arrow batch per tile leaves Python.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, cols = np.divmod(np.arange(tile * tile, dtype=np.int32), tile)
        for batch in batches:
            for scene_id, height, width, raster in zip(batch["scene_id"], batch["height"], batch["width"], batch["raster"]):
                image = np.frombuffer(raster, dtype=np.uint8).reshape(int(height), int(width), 4)
                per_row = int(width) // tile
                for tile_row in range(int(height) // tile):
                    for tile_col in range(per_row):
                        part = image[tile_row * tile : (tile_row + 1) * tile, tile_col * tile : (tile_col + 1) * tile]
                        bands = part.reshape(-1, 4).astype(np.int32)
                        yield pd.DataFrame(
                            {
                                "scene_id": np.full(tile * tile, scene_id, dtype=np.int64),
                                "tile_no": np.full(tile * tile, tile_row * per_row + tile_col, dtype=np.int32),
                                "row_in": rows,
                                "col_in": cols,
                                "r": bands[:, 0],
                                "g": bands[:, 1],
                                "b": bands[:, 2],
                                "ir": bands[:, 3],
                            }
                        )

    return rasters.mapInPandas(cut, PIXEL_SCHEMA)


def strip_intensities(image: np.ndarray) -> np.ndarray:
    """Intensity of each pixel of a (rows, columns, 4) image, by the same double operations as :func:`intensity`."""
    bands = image.astype(np.int32)
    return ((bands[..., 0] + bands[..., 1] + bands[..., 2]) / 3.0 * (bands[..., 3] / 100.0)).astype(np.int32)


def feature_vector(blocks: np.ndarray, threshold: int) -> np.ndarray:
    """Row then column differences of a square array of block sums, as -1/0/1.

    Horizontal difference (i, j) has index ``i*(grid-1)+j``, vertical (i, j)
    ``grid*(grid-1) + j*(grid-1) + i``; next minus current, 1 above
    ``threshold``, -1 below ``-threshold``.
    """
    steps = np.concatenate([np.diff(blocks, axis=1).ravel(), np.diff(blocks, axis=0).T.ravel()])
    return (steps > threshold).astype(np.int8) - (steps < -threshold).astype(np.int8)


def signature_text(features: np.ndarray, chunk: int) -> str:
    """One hexadecimal character for each full chunk of ``chunk`` features.

    It is character 16 of the MD5 of the chunk's values written as 8-byte
    little-endian integers; a trailing partial chunk is unused.
    """
    chunks = features[: len(features) // chunk * chunk].astype("<i8").reshape(-1, chunk)
    return "".join(hashlib.md5(values.tobytes()).hexdigest()[16] for values in chunks)


#: What a raster pass can take from each tile: Spark and Arrow type.
MEASURES = {
    "corner": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32())),  # bands of the top-left pixel
    "blocks": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32())),  # intensity sums, row-major
    "features": (T.ArrayType(T.ByteType()), pa.list_(pa.int8())),
    "signature": (T.StringType(), pa.string()),
}


def tile_measures(raster: pa.Buffer, height: int, width: int, wanted: tuple[str, ...], factor: int, chunk: int, tile: int) -> Iterator[dict]:
    """The ``wanted`` measures of every tile of one raster, row-major, one strip of tiles at a time."""
    image = np.frombuffer(raster, np.uint8).reshape(height, width, 4)
    grid, per_row = tile // factor, width // tile
    for top in range(0, height, tile):
        strip = image[top : top + tile]
        sums = None
        if wanted != ("corner",):
            # axes: block row, row in block, tile, block column, column in block
            sums = strip_intensities(strip).reshape(grid, factor, per_row, grid, factor).sum(axis=(1, 4), dtype=np.int32)
        for k in range(per_row):
            found = {"corner": strip[0, k * tile].astype(np.int32)}
            if sums is not None:
                found["blocks"] = sums[:, k].ravel()
            if "features" in wanted or "signature" in wanted:
                found["features"] = feature_vector(sums[:, k], factor * factor)
            if "signature" in wanted:
                found["signature"] = signature_text(found["features"], chunk)
            yield found


def raster_pass(
    scenes: DataFrame, wanted: tuple[str, ...], factor: int = FACTOR, chunk: int = CHUNK, tile: int = TILE,
    opener: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None,
) -> DataFrame:
    """One read of the raster column for the scenes' status and the ``wanted`` :data:`MEASURES` of their tiles.

    Each scene gives one row with its own columns, the length of its raster as
    ``n_bytes`` (null without one) and null tile columns; each tile of a raster
    that fits its size gives one with ``scene_id, tile_no, tile`` and the measures.
    Tiles of superseded deliveries are among them.

    With an ``opener`` the scenes are files that it turns into rows with rasters
    (:func:`tessera.sources.scenes.archive_opener`); their rasters never leave the Python
    process that opens them.
    """
    prepared = scenes if opener else scenes.select(*SCENE_COLUMNS, "raster")
    sizes = {side: T.StructField(side, T.IntegerType()) for side in ("height", "width")}
    given = {field.name: field for field in prepared.schema.fields}
    tile_fields = [T.StructField("n_bytes", T.LongType()), T.StructField("tile_no", T.IntegerType()), T.StructField("tile", T.StringType())]
    measures = [T.StructField(name, MEASURES[name][0]) for name in wanted]
    schema = T.StructType([*((sizes | given)[name] for name in SCENE_COLUMNS), *tile_fields, *measures])

    def fits(height: int | None, width: int | None, n_bytes: int) -> bool:
        sides = (height or 0, width or 0)
        return min(sides) > 0 and not any(side % tile for side in sides) and n_bytes == sides[0] * sides[1] * 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in opener(batches) if opener else batches:
            n, rasters = batch.num_rows, batch.column("raster")
            batch = batch.select(SCENE_COLUMNS)
            n_bytes = pc.binary_length(rasters).cast(pa.int64())
            blank = [pa.nulls(n, t) for t in (pa.int32(), pa.string(), *(MEASURES[name][1] for name in wanted))]
            yield pa.RecordBatch.from_arrays([*batch.columns, n_bytes, *blank], names=schema.names)
            for k, raster in enumerate(rasters):
                scene_id, name, height, width = (batch.column(c)[k].as_py() for c in ("scene_id", "file_name", "height", "width"))
                if raster.is_valid and fits(height, width, n_bytes[k].as_py()):
                    found = list(tile_measures(raster.as_buffer(), height, width, wanted, factor, chunk, tile))
                    none = [pa.nulls(len(found), column.type) for column in (*batch.columns[1:], n_bytes)]
                    numbers = [pa.array(range(len(found)), pa.int32()), pa.array([f"{name}-{i}" for i in range(len(found))])]
                    taken = [pa.array([f[m] for f in found], MEASURES[m][1]) for m in wanted]
                    ids = pa.array([scene_id] * len(found), pa.int64())
                    yield pa.RecordBatch.from_arrays([ids, *none, *numbers, *taken], names=schema.names)

    return prepared.mapInArrow(run, schema)


def tile_intensities(scenes: DataFrame, tile: int = TILE) -> DataFrame:
    """``tile, row_in, col_in, intensity`` for every pixel of rasters that fit their size.

    ``scenes`` has ``file_name, height, width, raster``; tiles are named where the raster is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = (pa.array(c) for c in np.divmod(np.arange(tile * tile, dtype=np.int32), np.int32(tile)))
        for batch in batches:
            for name, height, width, raster in zip(*batch.columns):
                image = np.frombuffer(raster.as_buffer(), np.uint8).reshape(height.as_py(), width.as_py(), 4)
                corners = [(r, c) for r in range(0, image.shape[0], tile) for c in range(0, image.shape[1], tile)]
                for k, (r, c) in enumerate(corners):
                    values = pa.array(strip_intensities(image[r : r + tile, c : c + tile]).ravel())
                    names = pa.repeat(f"{name}-{k}", tile * tile)
                    yield pa.RecordBatch.from_arrays([names, rows, columns, values], names=["tile", "row_in", "col_in", "intensity"])

    fits = F.col("raster").isNotNull() & _size_ok(F.col("height"), F.col("width"), F.octet_length("raster"), tile)
    held = scenes.where(fits).select("file_name", "height", "width", "raster")
    return held.mapInArrow(run, "tile string, row_in int, col_in int, intensity int")


def intensity(r: Column, g: Column, b: Column, ir: Column) -> Column:
    """Infrared-weighted intensity ``((R+G+B)/3)*(IR/100)`` in double, truncated to INT."""
    return ((r + g + b) / F.lit(3.0) * (ir / F.lit(100.0))).cast("int")


def pixel_intensity(pixels: DataFrame) -> DataFrame:
    """``scene_id, tile_no, row_in, col_in, intensity`` for every pixel."""
    return pixels.select(
        "scene_id", "tile_no", "row_in", "col_in",
        intensity(F.col("r"), F.col("g"), F.col("b"), F.col("ir")).alias("intensity"),
    )


def block_sums(intensities: DataFrame, factor: int = FACTOR, tile: int = TILE) -> DataFrame:
    """``scene_id, tile_no, blocks``: intensity sums over ``factor`` x ``factor`` blocks, row-major.

    Exact integer sums: block means differ by more than 1 exactly when the
    sums differ by more than ``factor**2``.
    """
    g = tile // factor
    per_block = intensities.groupBy(
        "scene_id",
        "tile_no",
        (F.col("row_in") / F.lit(factor)).cast("int").alias("bi"),
        (F.col("col_in") / F.lit(factor)).cast("int").alias("bj"),
    ).agg(F.sum("intensity").cast("int").alias("s"))
    keyed = per_block.select("scene_id", "tile_no", F.struct((F.col("bi") * g + F.col("bj")).alias("k"), "s").alias("e"))
    per_tile = keyed.groupBy("scene_id", "tile_no").agg(F.array_sort(F.collect_list("e")).alias("e"))
    return per_tile.select("scene_id", "tile_no", F.transform("e", lambda x: x["s"]).alias("blocks"))


# DuckDB statements over views ``scenes`` and ``query_tiles`` stating what the operators return.
SCENE_STATUS_SQL = """
WITH meta AS (
  SELECT scene_id, path, file_name, modified, height, width,
         CASE WHEN raster IS NULL THEN 'no_raster'
              WHEN height <= 0 OR width <= 0 OR height % 500 <> 0 OR width % 500 <> 0
                   OR octet_length(raster) <> CAST(height AS BIGINT) * width * 4 THEN 'bad_size' END AS early
  FROM scenes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, early IS NULL ORDER BY modified DESC, scene_id DESC) AS rk
  FROM meta
)
SELECT scene_id, path, file_name, modified, height, width,
       coalesce(early, CASE WHEN rk > 1 THEN 'superseded' END) AS reason
FROM ranked
"""

SCENE_INGEST_SQL = f"""
SELECT scene_id, file_name, height, width, CAST((height // 500) * (width // 500) AS INTEGER) AS n_tiles
FROM ({SCENE_STATUS_SQL}) WHERE reason IS NULL
"""

SCENE_REJECTS_SQL = f"""
SELECT scene_id, path, reason FROM ({SCENE_STATUS_SQL}) WHERE reason IS NOT NULL
"""

TILE_SPLIT_SQL = f"""
SELECT file_name || '-' || CAST(n AS VARCHAR) AS tile, scene_id, CAST(n AS INTEGER) AS tile_no,
       CAST(n // (width // 500) AS INTEGER) AS tile_row, CAST(n % (width // 500) AS INTEGER) AS tile_col
FROM (SELECT scene_id, file_name, width, unnest(range(0, n_tiles)) AS n FROM ({SCENE_INGEST_SQL}))
"""

TILE_CORNER_PIXEL_SQL = f"""
WITH located AS (
  SELECT t.tile, q.priority, s.raster,
         (CAST(t.tile_row AS BIGINT) * 500 * s.width + t.tile_col * 500) * 4 AS off
  FROM ({TILE_SPLIT_SQL}) t JOIN query_tiles q ON q.tile = t.tile JOIN scenes s ON s.scene_id = t.scene_id
)
SELECT tile, priority,
       CAST(('0x' || substr(hex(raster), CAST(2 * off + 1 AS BIGINT), 2)) AS INTEGER) AS r,
       CAST(('0x' || substr(hex(raster), CAST(2 * off + 3 AS BIGINT), 2)) AS INTEGER) AS g,
       CAST(('0x' || substr(hex(raster), CAST(2 * off + 5 AS BIGINT), 2)) AS INTEGER) AS b,
       CAST(('0x' || substr(hex(raster), CAST(2 * off + 7 AS BIGINT), 2)) AS INTEGER) AS ir
FROM located
"""
