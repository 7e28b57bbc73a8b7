"""Small helpers shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_checkpoint_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, batch_bytes: int | None = None) -> DataFrame:
    """``df`` written to the checkpoint folder, for the branches of a job that read it more than once.

    Nothing is cached on executors.  The files belong to the table returned: Spark
    removes them once it is no longer referenced if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.

    ``batch_bytes`` is for heavy rows such as rasters: Python steps get them in Arrow batches
    that end at this size.  The session's own setting is back when the table is stored.
    """
    shared_checkpoint_dir(df.sparkSession)
    if batch_bytes is None:
        return df.checkpoint()
    conf = df.sparkSession.conf
    before = conf.get(BATCH_BYTES, None)
    conf.set(BATCH_BYTES, str(batch_bytes))
    try:
        return df.checkpoint()
    finally:
        if before is None:
            conf.unset(BATCH_BYTES)
        else:
            conf.set(BATCH_BYTES, before)


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else None.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even when
    the answer is no; callers then take their shuffle-based path.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return None


def without_ids(rows: DataFrame, ids: DataFrame, column: str, max_ids: int) -> DataFrame:
    """``rows`` whose ``column`` (a number, never null) isn't in ``ids``; no row is moved, however many ids there are.

    Up to ``max_ids`` ids are broadcast.  More are taken range by range, each with
    the rows of that range, so that heavy rows such as rasters stay where they are read.
    """
    few = checked_broadcast(ids, max_ids)
    if few is not None:
        return rows.join(few, column, "left_anti")
    parts = math.ceil(2 * ids.count() / max_ids)
    edges = sorted(set(ids.approxQuantile(column, [k / parts for k in range(1, parts)], 1 / (8 * parts))))
    value = F.col(column)
    ranges = [value <= edges[0], *((value > a) & (value <= b) for a, b in zip(edges, edges[1:])), value > edges[-1]]
    kept = [rows.where(r).join(F.broadcast(ids.where(r)), column, "left_anti") for r in ranges]
    found = kept[0]
    for part in kept[1:]:
        found = found.unionByName(part)
    return found
