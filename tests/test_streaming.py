"""The streaming jobs over files arriving in a folder equal the batch jobs over the same files."""

import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from plain_rows import rows
from tessera.operators import mentions as m
from tessera.operators import words
from tessera.streaming import arrivals


def test_streaming_word_count_matches_batch(spark, tmp_path):
    source = tmp_path / "lines"
    source.mkdir()
    (source / "one.txt").write_text("The horse raced past the barn fell\nA horse, a HORSE!\n")
    (source / "two.txt").write_text("\tthe end.\n\n")
    out = str(tmp_path / "counts")
    name = f"wc_{uuid.uuid4().hex}"
    arrivals.start_word_count(spark, str(source), out, name=name, once=True).awaitTermination()
    (source / "three.txt").write_text("the last the\n")
    arrivals.start_word_count(spark, str(source), out, name=name, once=True).awaitTermination()
    got = dict(rows(arrivals.latest_word_counts(spark, out)))
    lines = spark.read.text(str(source)).select(F.col("value").alias("line"))
    assert got == dict(rows(words.word_count(lines)))
    assert got["the"] == 5


def test_streaming_mentions_match_batch(spark, tmp_path):
    source = tmp_path / "blogs"
    source.mkdir()
    # Made-up blog files.
    (source / "1.m.20.Farming.Leo.xml").write_text(
        "<Blog>\n<date>1,May,2004</date>\n<post>farming and Freight</post>\n</Blog>"
    )
    (source / "2.f.30.Freight.Leo.xml").write_text("<Blog><date>2,May,2004</date> <post>freight</post></Blog>")
    dictionary = spark.createDataFrame([("Farming",), ("Freight",)], "industry string")
    out = str(tmp_path / "mentions")
    name = f"mentions_{uuid.uuid4().hex}"
    arrivals.start_industry_mentions(spark, str(source), dictionary, out, name=name, once=True).awaitTermination()
    (source / "3.f.30.Freight.Leo.xml").write_text("<Blog><date>3,June,2004</date> <post>Freight freight</post></Blog>")
    arrivals.start_industry_mentions(spark, str(source), dictionary, out, name=name, once=True).awaitTermination()
    got = Counter({(t, ym): n for t, ym, n in rows(arrivals.industry_mention_totals(spark, out))})
    files = spark.read.text(str(source), wholetext=True).select(
        F.lit(0).cast("long").alias("file_id"), F.col("value").alias("content")
    )
    posts, _ = m.split_posts(m.blog_posts(files))
    batch = m.mentions_by_month(m.post_industry_mentions(posts, dictionary))
    assert got == Counter({(t, ym): n for t, ym, n in rows(batch)})
    assert got[("freight", "2004-June")] == 2
    assert os.path.isdir(os.path.join(out, "batch_id=0"))
