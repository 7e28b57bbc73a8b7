"""Raster scene deliveries: one row per archive with its decoded raster.

Rows carry ``scene_id, path, file_name, modified, length, height, width,
raster`` where ``raster`` holds ``height*width*4`` bytes, row-major, bands
R, G, B, IR per pixel (NULL when the archive held no raster).

``read_scene_archives`` builds the same rows from a folder of archives read as
binary files, with a decoder turning archive bytes into a raster;
``tiff_zip_decoder`` is one for ZIP archives holding a baseline TIFF.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

SCENE_SCHEMA = T.StructType(
    [
        T.StructField("scene_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("raster", T.BinaryType()),
    ]
)

# A decoder maps archive bytes to (height, width, raster bytes), or None when
# the archive holds no raster.
Decoder = Callable[[bytes], "tuple[int, int, bytes] | None"]


def tiff_zip_decoder(any_case: bool = True) -> Decoder:
    """A decoder for a ZIP archive whose first ``.tif``/``.tiff`` member is the raster.

    The TIFF must be a baseline, strip-organised image of 4 interleaved 8-bit
    samples per pixel (R, G, B, IR), uncompressed or Deflate-compressed
    without predictor, in either byte order.  An archive without such a member,
    or one that can't be read, decodes to None; an image of other bands keeps
    its size with an empty raster, so that it is rejected for its size.  ``any_case`` says whether ``.TIF`` counts
    too; without it only members ending in ``.tif`` do.  The decoder is built by a factory so that the function shipped
    to the executors is self-contained.
    """
    import io
    import struct
    import zipfile
    import zlib

    field_sizes = {1: 1, 3: 2, 4: 4}
    field_codes = {1: "B", 3: "H", 4: "I"}

    def tiff_raster(data: bytes) -> tuple[int, int, bytes] | None:
        order = {b"II": "<", b"MM": ">"}.get(data[:2])
        if order is None or len(data) < 8 or struct.unpack(order + "H", data[2:4])[0] != 42:
            return None
        ifd = struct.unpack(order + "I", data[4:8])[0]
        (n_entries,) = struct.unpack(order + "H", data[ifd : ifd + 2])
        fields = {}
        for i in range(n_entries):
            start = ifd + 2 + 12 * i
            tag, kind, count, inline = struct.unpack(order + "HHI4s", data[start : start + 12])
            if kind not in field_sizes:
                continue
            size = field_sizes[kind] * count
            if size <= 4:
                raw = inline[:size]
            else:
                offset = struct.unpack(order + "I", inline)[0]
                raw = data[offset : offset + size]
            fields[tag] = struct.unpack(order + field_codes[kind] * count, raw)
        width, height = fields.get(256, (0,))[0], fields.get(257, (0,))[0]
        compression = fields.get(259, (1,))[0]
        readable = (
            fields.get(284, (1,))[0] == 1  # interleaved samples
            and fields.get(317, (1,))[0] == 1  # no predictor
            and compression in (1, 8, 32946)  # none, Deflate
            and 273 in fields
            and 279 in fields
        )
        if not readable or width <= 0 or height <= 0:
            return None
        if fields.get(277, (1,))[0] != 4 or any(bits != 8 for bits in fields.get(258, (1,))):
            return height, width, b""
        strips = [data[o : o + c] for o, c in zip(fields[273], fields[279])]
        if compression != 1:
            strips = [zlib.decompress(strip) for strip in strips]
        raster = b"".join(strips)
        size = width * height * 4
        return (height, width, raster[:size]) if len(raster) >= size else None

    def is_raster(name: str) -> bool:
        return name.lower().endswith((".tif", ".tiff")) if any_case else name.endswith(".tif")

    def decode(content: bytes) -> tuple[int, int, bytes] | None:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in archive.infolist():
                    if is_raster(member.filename):
                        return tiff_raster(archive.read(member))
        except (zipfile.BadZipFile, zlib.error, struct.error, EOFError):
            return None
        return None

    return decode


def scenes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``scenes`` table."""
    return read_table(spark, folder, "scenes")


def query_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """``tile, priority``: the tiles whose similar tiles are wanted."""
    return read_table(spark, folder, "query_tiles")


def archive_files(archives: DataFrame) -> DataFrame:
    """``scene_id, path, file_name, modified, length, content`` from rows of archive files (:func:`scene_archives`)."""
    name = F.substring_index("path", "/", -1).alias("file_name")
    files = archives.select(F.col("archive_id").alias("scene_id"), "path", name, "modified", "length", "content")
    return files.select(*(F.col(field.name).cast(field.dataType) for field in SCENE_SCHEMA.fields[:5]), "content")


def archive_opener(decoder: Decoder) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step from batches of :func:`archive_files` to scene rows, one archive at a time.

    An archive without a usable raster keeps a NULL ``raster`` and no size.  A raster is
    handed on before the next archive is opened, as compressed archives can grow many times over.
    """
    columns = SCENE_SCHEMA.fieldNames()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, content in enumerate(batch.columns[-1]):
                height, width, raster = decoder(content.as_py()) or (None, None, None)
                found = [pa.array([height], pa.int32()), pa.array([width], pa.int32()), pa.array([raster], pa.binary())]
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns[:-1], *found], names=columns)

    return decode


def decoded_archives(archives: DataFrame, decoder: Decoder) -> DataFrame:
    """Scene rows from rows of archive files, each decoded in the task that reads it."""
    return archive_files(archives).mapInArrow(archive_opener(decoder), SCENE_SCHEMA)


def scene_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``archive_id, path, modified, length, content``: the stored files of an archive folder."""
    return read_table(spark, folder, "scene_archives")


def read_scene_archives(
    spark: SparkSession, folder: str, decoder: Decoder, glob: str = "*.zip", recursive: bool = True
) -> DataFrame:
    """Read a folder of archives as binary files and decode each into a scene row.

    Sub-folders are read too unless ``recursive`` is False (a file delivered
    again arrives under another folder).  Decoding runs in the reading task,
    and each raster leaves it before the next archive is opened; archives
    without a raster keep a NULL ``raster`` so that they reach the rejects.  ``scene_id`` is a stable hash of the path.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    files = reader.option("recursiveFileLookup", str(recursive).lower()).load(folder)
    columns = SCENE_SCHEMA.fieldNames()

    def scene_id(path: str) -> int:
        return int.from_bytes(hashlib.blake2b(path.encode("utf-8"), digest_size=8).digest(), "big", signed=True)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, modified, length, content in zip(
                batch["path"], batch["modificationTime"], batch["length"], batch["content"]
            ):
                found = decoder(bytes(content))
                height, width, raster = found if found is not None else (0, 0, None)
                row = (scene_id(path), path, path.rsplit("/", 1)[-1], modified, int(length), height, width, raster)
                yield pd.DataFrame([row], columns=columns)

    decoded_schema = T.StructType(
        [T.StructField(f.name, T.TimestampType()) if f.name == "modified" else f for f in SCENE_SCHEMA.fields]
    )
    decoded = files.mapInPandas(decode, decoded_schema)
    return decoded.withColumn("modified", F.col("modified").cast("timestamp_ntz"))
