"""Jobs see files that arrive between two calls, and survive odd file names."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from plain_rows import rows

from tessera.plans import blog_jobs, image_jobs


def scene(scene_id, side=500):
    """A made-up scene of one flat tile."""
    path = f"/in/made-up-{scene_id}.zip"
    raster = bytes([scene_id * 20]) * (side * side * 4)
    return {
        "scene_id": scene_id, "path": path, "file_name": path[4:], "modified": dt.datetime(2020, 1, scene_id),
        "length": 10, "height": side, "width": side, "raster": raster,
    }


def test_scenes_that_arrive_later_are_seen(spark, tmp_path):
    folder = tmp_path / "scenes.parquet"
    folder.mkdir()
    schema = pa.schema(
        [("scene_id", pa.int64()), ("path", pa.string()), ("file_name", pa.string()), ("modified", pa.timestamp("us")),
         ("length", pa.int64()), ("height", pa.int32()), ("width", pa.int32()), ("raster", pa.binary())]
    )
    jobs = (image_jobs.scene_ingest, image_jobs.tile_signature, image_jobs.svd_embed)
    for n in (1, 2):
        pq.write_table(pa.Table.from_pylist([scene(n)], schema), folder / f"{n}.parquet")
        assert [job(spark, str(tmp_path)).count() for job in jobs] == [n, n, n]


def test_an_entry_that_is_no_pattern_is_set_aside(spark, tmp_path):
    post = "<Blog><date>3,May,2004</date> <post> sales of bio+chem and biochem </post></Blog>"
    names = ["1.male.25.(Sales.Leo.xml", "2.male.25.bio+chem.Leo.xml", "3.female.30.sales.Leo.xml"]
    files = [
        {"file_id": k, "file_name": name, "content": post, "size_bytes": len(post), "modified": dt.datetime(2005, 1, 1)}
        for k, name in enumerate(names)
    ]
    pq.write_table(pa.Table.from_pylist(files), tmp_path / "blog_files.parquet")
    counts = {(r["industry"], r["n"]) for r in blog_jobs.industry_mentions_raw_regex(spark, str(tmp_path)).collect()}
    assert counts == {("biochem", 3), ("sales", 3)}
    assert rows(blog_jobs.industry_pattern_rejects(spark, str(tmp_path))) == [("(Sales",)]
