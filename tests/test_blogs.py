"""Blog posts and industry mentions against a brute-force Python regex version."""

import os
import re
from collections import Counter
from datetime import datetime

import pandas as pd

from plain_rows import rows
from tessera.operators import mentions as m
from tessera.plans import blog_jobs

POST = re.compile(r"<date>(.*?)</date> <post>(.*?)</post>", re.I | re.S)


def python_posts(files):
    """(file_id, seq, date_text, ym, post) as the job defines them."""
    out = []
    for file_id, content in files:
        text = re.sub(r"\s+", " ", content)
        for seq, (d, p) in enumerate(POST.findall(text), start=1):
            parts = d.split(",")
            ym = f"{parts[2]}-{parts[1]}" if len(parts) >= 3 else None
            out.append((file_id, seq, d, ym, p))
    return out


def python_dictionary(names, fold_case=False):
    terms = set()
    for name in names:
        parts = name.split(".")
        if len(parts) >= 4 and parts[3]:
            terms.add(parts[3].lower() if fold_case else parts[3])
    return terms


def python_by_month(files, names, fold_case=False):
    terms = python_dictionary(names, fold_case)
    totals = Counter()
    for _, _, _, ym, post in python_posts(files):
        if ym is None:
            continue
        for term in terms:
            pattern = r"\b" + re.escape(term.lower()) + r"\b"
            n = len(re.findall(pattern, post.lower(), re.I))
            if n:
                totals[(term.lower(), ym)] += n
    return dict(totals)


# Made-up blog files: upper-case tags, a post glued to its date, a two-field
# date, a term twice, a hyphenated term next to its part, two spellings that
# differ by case, a regular-expression character in a name, a short name.
FILES = [
    (1, "1.male.25.Farming.Leo.xml",
     "<Blog>\n<date>31,May,2004</date>\n\n<post>\n Farming and farming, FARMING! sea-freight rules\n</post>\n"
     "<DATE>1,June,2004</DATE> <POST>Freight and Sea-Freight; bio+chem biochem</POST>\n</Blog>"),
    (2, "2.female.30.farming.Aries.xml",
     "<Blog><date>2,May,2004</date>\t<post>farming_x xfarming farming.</post>"
     "<date>5,May,2004</date><post>glued</post> <date>6,May,2004</date> <post>Farming</post></Blog>"),
    (3, "3.male.40.Sea-Freight.Virgo.xml",
     "<Blog><date>7,2004</date> <post>freight without a month</post><date>08, Mai ,2004</date> <post>Freight</post></Blog>"),
    (4, "4.male.41.Freight.Virgo.xml", "<Blog>no posts at all</Blog>"),
    (5, "5.male.42.Bio+Chem.Virgo.xml", "<Blog><date>9,July,2004</date> <post>Bio+Chem bio+chem biochem</post></Blog>"),
    (6, "6.male.xml", "<Blog><date>9,July,2004</date> <post>xml freight</post></Blog>"),
    (7, "7.a.b.xml.c", "<Blog><date>9,July,2004</date> <post>XML farming</post></Blog>"),
]


def files_df(spark, files=FILES):
    now = datetime(2020, 1, 1)
    data = [(i, name, content, len(content.encode()), now) for i, name, content in files]
    return spark.createDataFrame(
        data, "file_id long, file_name string, content string, size_bytes long, modified timestamp_ntz"
    )


def write_folder(spark, tmp_path, files=FILES):
    folder = str(tmp_path)
    files_df(spark, files).write.mode("overwrite").parquet(os.path.join(folder, "blog_files.parquet"))
    return folder


def test_posts_match_python(spark):
    got = sorted(rows(m.blog_posts(files_df(spark))))
    expected = sorted(python_posts([(i, c) for i, _, c in FILES]))
    assert got == expected
    glued = [r for r in got if r[0] == 2]
    assert glued[1][2] == "5,May,2004</date><post>glued</post> <date>6,May,2004"


def test_dictionary(spark, tmp_path):
    folder = write_folder(spark, tmp_path)
    got = {t for (t,) in rows(blog_jobs.industry_dictionary(spark, folder))}
    assert got == python_dictionary([n for _, n, _ in FILES])
    assert {"Farming", "farming", "xml", "Bio+Chem"} <= got


def test_mentions_by_month_match_python(spark, tmp_path):
    folder = write_folder(spark, tmp_path)
    files = [(i, c) for i, _, c in FILES]
    names = [n for _, n, _ in FILES]
    got = {(t, ym): n for t, ym, n in rows(blog_jobs.industry_mentions_by_month(spark, folder))}
    assert got == python_by_month(files, names)
    # two spellings of farming double the count; the hyphenated term and its part both count
    assert got[("farming", "2004-May")] == 2 * 3 + 2 * 1
    folded = {(t, ym): n for t, ym, n in rows(blog_jobs.industry_mentions_case_folded(spark, folder))}
    assert folded == python_by_month(files, names, fold_case=True)
    assert all(n <= got[k] for k, n in folded.items())


def test_series_and_rejects(spark, tmp_path):
    folder = write_folder(spark, tmp_path)
    by_month = {(t, ym): n for t, ym, n in rows(blog_jobs.industry_mentions_by_month(spark, folder))}
    series = dict(rows(blog_jobs.industry_month_series(spark, folder)))
    rebuilt = {(t, ym): n for t, s in series.items() for ym, n in s}
    assert rebuilt == by_month
    for s in series.values():
        assert [ym for ym, _ in s] == sorted(ym for ym, _ in s)
    rejects = rows(blog_jobs.blog_post_rejects(spark, folder))
    assert rejects == [(3, 1, "7,2004")]


def test_raw_regex_rule(spark, tmp_path):
    folder = write_folder(spark, tmp_path)
    got = {(t, ym): n for t, ym, n in rows(blog_jobs.industry_mentions_raw_regex(spark, folder))}
    # bio+chem as a pattern matches "biochem" and "bioochem", never the literal text
    assert got.get(("biochem", "2004-July")) == 1
    assert ("bio+chem", "2004-July") not in got
    assert got[("freight", "2004-June")] == 2


def test_mentions_on_odd_table(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    table = pd.read_parquet(os.path.join(folder, "blog_files.parquet"))
    files = list(zip(table["file_id"], table["content"]))
    names = list(table["file_name"])
    got = {(t, ym): n for t, ym, n in rows(blog_jobs.industry_mentions_by_month(spark, folder))}
    assert got == python_by_month(files, names)


def test_mentions_with_join_only(spark, data_dir):
    """Without the first-run set in the plan the join alone gives the same mentions."""
    files = spark.read.parquet(os.path.join(data_dir, "odd", "blog_files.parquet"))
    posts = m.blog_posts(files)
    dictionary = m.industry_dictionary(files)
    with_set = sorted(rows(m.post_industry_mentions(posts, dictionary)))
    join_only = sorted(rows(m.post_industry_mentions(posts, dictionary, plan_first_runs=0)))
    assert with_set == join_only and with_set


def test_mentions_by_owner(spark):
    # made-up blogs: two writers in farming, one in law, one without an industry
    post = "<Blog><date>1,May,2004</date> <post>{}</post></Blog>"
    files = spark.createDataFrame(
        [
            (1, "1.male.20.Farming.Leo.xml", post.format("Law, law and farming")),
            (1, "1.male.20.Farming.Leo.xml", post.format("Law, law and farming")),
            (2, "2.female.30.Law.Leo.xml", post.format("farming")),
            (3, "3.male", post.format("law")),
        ],
        "file_id long, file_name string, content string",
    )
    found = set(rows(m.mentions_by_owner(files, blog_jobs.mentions_of)))
    assert found == {("farming", "law", 4, 2, 4 / 6), ("farming", "farming", 2, 2, 2 / 6), ("law", "farming", 1, 1, 1.0)}
