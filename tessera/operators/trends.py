"""How much attention each industry gets over time: its share of the posts of every calendar month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]


def post_month(date_text: Column) -> Column:
    """First day of the month of a ``day,Month,year`` date, NULL without a full English month name and a four-digit year.

    Spaces around the fields and the case of the name don't matter; the day isn't looked at.
    """
    fields = F.split(date_text, ",", -1)
    name, year = (F.trim(F.get(fields, F.lit(k))) for k in (1, 2))
    number = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(name)).cast("int")
    usable = (number > 0) & year.rlike("^[0-9]{4}$") & (year != "0000")
    return F.when(usable, F.make_date(year.try_cast("int"), number, F.lit(1)))


def industry_trends(posts: DataFrame, mentions: DataFrame) -> DataFrame:
    """``industry, month, n_posts, share, share_before`` for every mentioned industry and month with posts.

    ``posts`` has one row with a ``month`` for each post, ``mentions`` one row with
    ``industry, month`` for each post and industry it mentions.  ``share_before`` is the
    share over the twelve calendar months before, NULL if they hold no post.
    """
    months = posts.groupBy("month").agg(F.count(F.lit(1)).alias("n_all"))
    # One row per month of the calendar at most, so the list stays small however many posts there are.
    calendar = months.agg(F.collect_list(F.struct("month", "n_all")).alias("months")).scalar()
    counts = mentions.groupBy("industry", "month").agg(F.count(F.lit(1)).alias("n_posts"))
    grid = counts.select("industry").distinct().select("industry", F.inline(calendar))
    filled = grid.join(counts, ["industry", "month"], "left").select("industry", "month", "n_all", F.coalesce("n_posts", F.lit(0)).alias("n_posts"))
    ordinal = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("industry").orderBy(ordinal).rangeBetween(-12, -1)
    return filled.select(
        "industry",
        "month",
        "n_posts",
        (F.col("n_posts") / F.col("n_all")).alias("share"),
        (F.sum("n_posts").over(year_before) / F.sum("n_all").over(year_before)).alias("share_before"),
    )
