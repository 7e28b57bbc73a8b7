"""Industry mentions in dated blog posts.

Pipeline: file names -> term dictionary; whole files -> dated posts with a
month key; posts x dictionary -> whole-word mention counts -> totals per
(term, month) -> one monthly series per term.

Whole-word matching without a posts-by-terms cross product: a lower-cased post
is cut into maximal alternating runs of word characters and of other
characters.  A whole-word occurrence of a term always starts and ends on run
edges, so it is a sequence of complete runs whose text equals the term.  Only
runs that begin some term become start rows (a set test in the plan while the
dictionary's first runs are few); they are equi-joined with the first run of
every term (a broadcast hash join while the dictionary is small, a shuffled
join with skew splitting beyond), and only those starts are checked against
the whole term and its boundary rules.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import NON_WORD_CLASS, WORD_CLASS, collapse_ws
from tessera.operators.words import SQL_WS

# Maximal runs of word characters or of non-word characters, in text order.
RUN_PATTERN = f"{WORD_CLASS}+|{NON_WORD_CLASS}+"

# One dated post: tags in any case, exactly one space between </date> and <post>,
# shortest date and post texts; applied after white space is collapsed.
POST_PATTERN = r"(?isu)<date>(.*?)</date> <post>(.*?)</post>"

# Regex word boundary with the same word characters as the run split.
_W = WORD_CLASS
BOUNDARY = f"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"


def name_field(file_name: Column, field: int = 4, sep: str = ".") -> Column:
    """The ``field``-th (1-based) ``sep``-separated field, NULL when the name has fewer."""
    parts = F.split(file_name, re.escape(sep), -1)
    return F.when(F.size(parts) >= field, F.element_at(parts, field))


def industry_dictionary(files: DataFrame, fold_case: bool = False) -> DataFrame:
    """``industry``: distinct non-empty fourth fields of the file names.

    Spelling is kept (``Farming`` and ``farming`` are two entries) unless
    ``fold_case`` merges entries that differ only by case into their lower case.
    """
    field = name_field(F.col("file_name"))
    if fold_case:
        field = F.lower(field)
    entries = files.select(field.alias("industry")).where(F.length("industry") > 0)
    return entries.distinct()


def month_key(date_text: Column) -> Column:
    """``yyyy-Month`` from ``d,Month,yyyy``: third field, '-', second field; NULL under three fields."""
    parts = F.split(date_text, ",", -1)
    return F.when(F.size(parts) >= 3, F.concat(F.element_at(parts, 3), F.lit("-"), F.element_at(parts, 2)))


def blog_posts(files: DataFrame) -> DataFrame:
    """``file_id, seq, date_text, ym, post``: every dated post of every file, in file order.

    The whole file is scanned once for complete matches; the date and post
    texts are then taken from each (short) match, which the same pattern
    splits exactly as it did in place.
    """
    text = collapse_ws(F.col("content"))
    # Generated straight from the match expression: a generator over a named
    # column would let the optimizer add a "has matches" filter below it that
    # runs the whole-file regular expressions a second time.
    matches = F.regexp_extract_all(text, F.lit(POST_PATTERN), 0)
    posts = files.select("file_id", F.posexplode(matches).alias("p", "m"))
    dated = posts.select(
        "file_id",
        (F.col("p") + 1).cast("int").alias("seq"),
        F.regexp_extract("m", POST_PATTERN, 1).alias("date_text"),
        F.regexp_extract("m", POST_PATTERN, 2).alias("post"),
    )
    return dated.select("file_id", "seq", "date_text", month_key(F.col("date_text")).alias("ym"), "post")


def split_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts with a month key, posts whose date has fewer than three fields)."""
    return posts.where(F.col("ym").isNotNull()), posts.where(F.col("ym").isNull())


def _term_shapes(dictionary: DataFrame) -> DataFrame:
    """Lower-cased terms with their runs, boundary needs and dictionary multiplicity."""
    lowered = dictionary.select(F.lower("industry").alias("term"))
    terms = lowered.groupBy("term").agg(F.count(F.lit(1)).alias("entries"))
    runs = F.regexp_extract_all(F.col("term"), F.lit(RUN_PATTERN), 0)
    return terms.select(
        "term",
        "entries",
        F.size(runs).alias("n_runs"),
        F.element_at(runs, 1).alias("first_run"),
        F.col("term").rlike(f"^{WORD_CLASS}").alias("starts_word"),
        F.col("term").rlike(f"{WORD_CLASS}$").alias("ends_word"),
    )


def _greedy_count(starts: Column, width: Column) -> Column:
    """Number of leftmost non-overlapping matches among sorted run starts of equal width."""
    init = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("next"))

    def step(acc: Column, s: Column) -> Column:
        taken = F.struct((acc["n"] + 1).alias("n"), (s + width).alias("next"))
        return F.when(s >= acc["next"], taken).otherwise(acc)

    return F.aggregate(F.array_sort(starts), init, step)["n"]


# Dictionaries whose terms begin with at most this many distinct runs have those
# runs written into the plan as a set, so that only runs which can begin a
# mention become start rows; larger ones rely on the join alone.
PLAN_FIRST_RUNS = 10_000


def post_industry_mentions(posts: DataFrame, dictionary: DataFrame, plan_first_runs: int = PLAN_FIRST_RUNS) -> DataFrame:
    """``file_id, seq, ym, industry, n``: whole-word mentions of each lower-cased term per post.

    A mention is a non-overlapping, case-insensitive occurrence of the term's
    exact text with a word boundary on both sides.  Dictionary entries that
    lower-case to the same term each count, so ``n`` is multiplied by them.
    """
    shapes = _term_shapes(dictionary)
    # Runs a term can span, plus one: each start row carries only this window of
    # the post, never the whole post, so long posts stay linear in size.  The
    # window length and the set of first runs are read from the dictionary
    # with one bounded fetch (subqueries are not allowed in lambdas).
    heads = shapes.groupBy("first_run").agg(F.max("n_runs").alias("n_runs"))
    fetched = heads.limit(plan_first_runs + 1).collect()
    if len(fetched) <= plan_first_runs:
        first_runs = [r["first_run"] for r in fetched]
        longest = max((r["n_runs"] for r in fetched), default=0)
    else:
        first_runs = None
        longest = shapes.agg(F.max("n_runs")).first()[0]
    reach = F.lit(int(longest or 0) + 1)
    lowered = F.regexp_extract_all(F.lower("post"), F.lit(RUN_PATTERN), 0)
    runs = posts.select("file_id", "seq", "ym", lowered.alias("runs"))
    total = F.size("runs")
    positions = F.when(total > 0, F.sequence(F.lit(1), total)).otherwise(F.array().cast("array<int>"))
    if first_runs is not None:
        # A set membership test (a hash set once the list is long) per run.
        positions = F.filter(positions, lambda p: F.element_at(F.col("runs"), p).isin(first_runs))
    windows = F.transform(
        positions, lambda p: F.struct(p.alias("start"), F.slice(F.col("runs"), p, reach).alias("window"))
    )
    starts = runs.select("file_id", "seq", "ym", total.alias("total"), F.inline(windows))
    starts = starts.select("*", F.get(F.col("window"), 0).alias("run"))
    hits = starts.join(shapes, starts["run"] == shapes["first_run"])
    start = F.col("start")
    last = start + F.col("n_runs") - 1
    span = F.array_join(F.slice("window", F.lit(1), F.col("n_runs")), "")
    matched = hits.where(
        (F.size("window") >= F.col("n_runs"))
        & (span == F.col("term"))
        & (F.col("starts_word") | (start > 1))
        & (F.col("ends_word") | (last < F.col("total")))
    ).select("file_id", "seq", "ym", "term", "entries", "n_runs", start.alias("start"))
    per_post = matched.groupBy("file_id", "seq", "ym", "term").agg(
        F.collect_list("start").alias("starts"),
        F.first("n_runs").alias("n_runs"),
        F.first("entries").alias("entries"),
    )
    return per_post.select(
        "file_id",
        "seq",
        "ym",
        F.col("term").alias("industry"),
        (_greedy_count(F.col("starts"), F.col("n_runs")) * F.col("entries")).alias("n"),
    )


# A character with a meaning in a regular expression outside a character class.
REGEX_SYNTAX = r"[.^$*+?{}\[\]\\|()]"


def mention_pattern(term: str) -> re.Pattern[str] | None:
    """A dictionary entry as a pattern for whole words in any case; None if it is no valid one."""
    try:
        return re.compile(rf"\b(?:{term})\b", re.IGNORECASE)
    except (re.error, OverflowError):
        return None


def post_industry_mentions_regex(posts: DataFrame, terms: list[str]) -> DataFrame:
    """``file_id, seq, ym, industry, n`` with each entry used unescaped as a regular expression.

    All of ``terms`` (one per spelling) are matched over the lower-cased post in one
    pass.  As in a ``findall``, a mention is keyed by the text it matched, so
    ``bio+chem`` reports ``biochem`` and ``bioochem`` separately.  Entries that are no
    valid pattern match nothing.
    """
    keys = posts.select("file_id", "seq", "ym").schema
    schema = T.StructType([*keys, T.StructField("industry", T.StringType()), T.StructField("n", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [p for p in map(mention_pattern, terms) if p]
        for batch in batches:
            found = [Counter(m[0] for p in patterns for m in p.finditer((post or "").lower())) for post in batch.column(3).to_pylist()]
            rows = pa.array([k for k, counts in enumerate(found) for _ in counts], pa.int64())
            texts, counts = pa.array([t for c in found for t in c], pa.string()), pa.array([n for c in found for n in c.values()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(rows) for k in range(3)), texts, counts], names=schema.names)

    return posts.select("file_id", "seq", "ym", "post").mapInArrow(run, schema)


def mentions_by_month(mentions: DataFrame) -> DataFrame:
    """``industry, ym, n``: mentions summed per term and month, posts without a month left out."""
    dated = mentions.where(F.col("ym").isNotNull())
    return dated.groupBy("industry", "ym").agg(F.sum("n").cast("bigint").alias("n"))


def mentions_by_owner(files: DataFrame, mentions_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``blogger_industry, industry, n, n_posts, share``: mentions by the industry of who wrote them.

    The writer's industry travels in the key of each file, so mentions are not
    joined back to files; files without an industry are left out.
    """
    owner = F.lower(name_field(F.col("file_name")))
    key = F.struct(owner.alias("owner"), F.monotonically_increasing_id().alias("file"))
    owned = files.where(F.length(owner) > 0).select(key.alias("file_id"), "file_name", "content")
    found = mentions_of(owned).groupBy(F.col("file_id.owner").alias("blogger_industry"), "industry")
    counts = found.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_posts"))
    total = F.sum("n").over(Window.partitionBy("blogger_industry"))
    return counts.select("*", (F.col("n") / total).alias("share"))


def month_series(by_month: DataFrame) -> DataFrame:
    """``industry, series``: the (ym, n) pairs of each term sorted by ym (one per month)."""
    return by_month.groupBy("industry").agg(
        F.sort_array(F.collect_list(F.struct("ym", "n"))).alias("series")
    )


# DuckDB statements over a view ``blog_files`` stating what the operators return.
INDUSTRY_DICTIONARY_SQL = """
SELECT DISTINCT parts[4] AS industry FROM (SELECT string_split(file_name, '.') AS parts FROM blog_files)
WHERE len(parts) >= 4 AND parts[4] <> ''
"""

_SQL_POST = "(?is)<date>(.*?)</date> <post>(.*?)</post>"

BLOG_POSTS_SQL = f"""
WITH found AS (
  SELECT file_id,
         regexp_extract_all(regexp_replace(content, '{SQL_WS}+', ' ', 'g'), '{_SQL_POST}', 1) AS dates,
         regexp_extract_all(regexp_replace(content, '{SQL_WS}+', ' ', 'g'), '{_SQL_POST}', 2) AS posts
  FROM blog_files
), numbered AS (
  SELECT file_id, dates, posts, unnest(generate_series(1, len(dates))) AS seq FROM found
)
SELECT file_id, CAST(seq AS INTEGER) AS seq, dates[seq] AS date_text,
       CASE WHEN len(string_split(dates[seq], ',')) >= 3
            THEN string_split(dates[seq], ',')[3] || '-' || string_split(dates[seq], ',')[2] END AS ym,
       posts[seq] AS post
FROM numbered
"""

BLOG_POST_REJECTS_SQL = f"""
SELECT file_id, seq, date_text FROM ({BLOG_POSTS_SQL}) WHERE ym IS NULL
"""
