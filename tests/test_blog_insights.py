"""Industry trends and guessed industries against plain Python on made-up blogs."""

import os
import random
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from plain_rows import rows
from test_blogs import FILES, files_df, python_dictionary, python_posts
from tessera.operators import industry_guesses
from tessera.plans import blog_jobs

MONTHS = "January February March April May June July August September October November December".split()

# Made-up posts with awkward dates: other case and spaces, foreign and cut month names, years of
# other lengths, year 0, a gap of over a year, an extra field.
DATED = [
    (11, "1.m.20.Mining.Leo.xml", "".join(f"<date>{d}</date> <post>{p}</post>\n" for d, p in [
        ("1, mAY ,2003", "mining"), ("x,May,2004", "mining mining"), ("2,May,2004", "nothing"), ("2,Mai,2004", "mining"),
        ("2,Sep,2004", "mining"), ("2,June,204", "mining"), ("2,June,0000", "mining"), ("2,June,0001", "Baking"),
        ("3,April,2005,late", "BAKING, mining"), ("3,May,2005", "rest"), ("3,June,2006", "rest"), ("June,2005", "mining"),
    ])),
    (12, "2.m.20.mining.Leo.xml", "<date>9,April,2005</date> <post>baking</post>"),
    (13, "3.m.20.Baking.Leo.xml", ""),
]


def python_trends(files):
    def month(d):
        parts = [p.strip(" ") for p in d.split(",")]
        names = [m.lower() for m in MONTHS]
        if len(parts) >= 3 and parts[1].lower() in names and re.fullmatch("[0-9]{4}", parts[2]) and parts[2] != "0000":
            return date(int(parts[2]), names.index(parts[1].lower()) + 1, 1)

    terms = python_dictionary([n for _, n, _ in files], fold_case=True)
    total, held = Counter(), defaultdict(Counter)
    for k, (_, _, content) in enumerate(files):
        for _, _, d, _, post in python_posts([(k, content)]):
            if month(d):
                total[month(d)] += 1
                for term in terms:
                    held[term][month(d)] += bool(re.search(rf"\b{re.escape(term)}\b", post.lower()))
    found = {}
    for term, by_month in held.items():
        if sum(by_month.values()):
            for m in total:
                before = [b for b in total if 1 <= (m.year - b.year) * 12 + m.month - b.month <= 12]
                share = sum(by_month[b] for b in before) / sum(total[b] for b in before) if before else None
                found[term, m] = (by_month[m], by_month[m] / total[m], share)
    return found


@pytest.mark.parametrize("files", [FILES, DATED, DATED + DATED[:1], []])
def test_trends_of_made_up_blogs(spark, files):
    found = rows(blog_jobs.trend_reports_of(files_df(spark, files))["industry_trends"])
    assert {r[:2]: r[2:] for r in found} == python_trends(files)
    assert len({r[:2] for r in found}) == len(found)


def test_trends_of_stored_blogs(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    table = spark.read.parquet(f"{folder}/blog_files.parquet")
    files = rows(table.select("file_id", "file_name", "content"))
    reports = blog_jobs.trend_reports(spark, folder)
    found = {r[:2]: r[2:] for r in rows(reports["industry_trends"])}
    assert found and found == python_trends(files)
    undated = rows(reports["undated_posts"])
    assert undated and sorted(undated) == sorted(rows(blog_jobs.undated_posts(spark, folder)))


def made_up_bloggers(n_industries=12, n_each=25):
    """Bloggers who share their vocabulary but for one word of their industry, a tenth of what they write."""
    rng = random.Random(4)
    common = [f"word{k}" for k in range(800)]
    files = []
    for k in range(n_industries * n_each):
        trade = k % n_industries
        words = rng.choices(common, weights=[1 / (r + 1) for r in range(800)], k=rng.choice([40, 200, 900]))
        words += [rng.choice([f"Tool{trade}", f"TOOL{trade}"])] * (len(words) // 9 + 1)
        rng.shuffle(words)
        name = f"Trade{trade}" if k // n_industries else ["Unlisted", "", "xml", "UNLISTED"][trade % 4]
        half = len(words) // 2
        posts = "".join(f"<date>x</date> <post>{' '.join(part)}</post>" for part in (words[:half], words[half:]))
        files.append((k, f"{k}.m.30.{name}.Leo.xml", posts))
    return files


def test_unlisted_industries(spark):
    files = made_up_bloggers()
    twin = files[3]
    files += [(9001, "short.xml", twin[2].upper().replace("DATE", "date").replace("POST", "post")), (9002, "2.m.3.unlisted.x", "<date>1</date> <post>12 34 !</post>"),
              (9003, "3.m.3.unlisted.x", ""), (9004, "4.m.3.unlisted.x", "<date>1</date> <post>neverseen</post>")]
    found = {r[0]: r[1:] for r in rows(industry_guesses.unlisted_industries(files_df(spark, files)))}
    assert set(found) == {*range(12), 9001, 9004}
    assert all(found[k][0] == f"trade{k}" for k in range(12))
    assert found[9001] == found[3]
    assert found[9004] == ("trade0", pytest.approx(1 / 12))
    assert all(0 <= confidence <= 1 for _, confidence in found.values())
    measured = rows(industry_guesses.guess_accuracy(files_df(spark, files)))
    assert sum(r[1] for r in measured) > 30 and sum(r[2] for r in measured) >= 0.95 * sum(r[1] for r in measured)


def test_no_examples_no_guesses(spark):
    files = files_df(spark, [(1, "1.m.3.unlisted.x", "<date>1</date> <post>some words</post>")])
    assert rows(industry_guesses.unlisted_industries(files)) == []
    assert rows(industry_guesses.unlisted_industries(files.where("false"))) == []
    assert rows(industry_guesses.guess_accuracy(files)) == []
