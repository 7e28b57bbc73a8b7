"""Guess the industry of bloggers who don't list one from the words of their posts.

Bloggers who list an industry are the examples.  A word speaks for an industry whose
bloggers use it at least twice as often as all others do; its weight is the logarithm
of how much more often.  A blogger gets the industry that the words of the posts speak
for most, beyond what they would say in average text: industries with few examples
have many words by chance.  Words that everybody uses speak for none, so they meet no weights in the
join, and nothing is held in memory for each industry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import collapse_ws, word_tokens
from tessera.operators.common import stored
from tessera.operators.mentions import POST_PATTERN, name_field

#: Fourth fields of file names that don't name an industry.
UNLISTED = ("", "xml", "unlisted")
#: Words of average text added to each industry's, so that a few short examples don't count for much.
AVERAGE_WORDS = 1000
#: A share of all words below which differences mean little.
RARE = 1e-4
#: What the words must say for an industry beyond average text, for each word of the posts.
LEAST_SAID = 0.05
#: Weights are whole multiples of this, so that sums don't depend on their order.
UNIT = 1e-6
#: One in so many examples is kept out of the learning when the accuracy is measured.
HELD_OUT = 5


def listed_industry(file_name: Column) -> Column:
    """The lower-cased industry that a file name lists, else NULL."""
    field = F.lower(name_field(file_name))
    return F.when(~field.isin(*UNLISTED), field)


def blogger_words(files: DataFrame) -> DataFrame:
    """``file, file_id, industry, word, n``: how often each file's posts hold each word with a letter.

    ``file`` tells files apart that share a ``file_id``.  Files without a letter in any post give no rows.
    """
    posts = F.array_join(F.regexp_extract_all(collapse_ws(F.col("content")), F.lit(POST_PATTERN), 2), " ")
    told_apart = files.select(F.monotonically_increasing_id().alias("file"), "file_id", "file_name", "content")
    words = told_apart.select("file", "file_id", listed_industry(F.col("file_name")).alias("industry"), F.explode(word_tokens(posts)).alias("word"))
    return words.where(F.col("word").rlike(r"\p{L}")).groupBy("file", "file_id", "industry", "word").agg(F.count(F.lit(1)).alias("n"))


def word_weights(examples: DataFrame) -> DataFrame:
    """``word, industry, weight, usual``: what each word says for the industries it speaks for, and its share of all words.

    ``examples`` are :func:`blogger_words` with an industry.
    """
    used = examples.groupBy("industry", "word").agg(F.sum("n").alias("n"))
    by_industry = examples.groupBy("industry").agg(F.sum("n").alias("n_industry"))
    by_word = examples.groupBy("word").agg(F.sum("n").alias("n_word"))
    total = examples.agg(F.sum("n").alias("n")).scalar()
    inside = (F.col("n") + AVERAGE_WORDS * F.col("n_word") / total) / (F.col("n_industry") + AVERAGE_WORDS)
    outside = (F.col("n_word") - F.col("n")) / F.greatest(total - F.col("n_industry"), F.lit(1))
    compared = used.join(by_industry, "industry").join(by_word, "word").select("word", "industry", inside.alias("inside"), outside.alias("outside"), (F.col("n_word") / total).alias("usual"))
    weight = F.ln((F.col("inside") + RARE) / (F.col("outside") + RARE)) / UNIT
    return compared.where("inside >= 2 * outside").select("word", "industry", weight.cast("bigint").alias("weight"), "usual")


def guessed_industries(words: DataFrame, examples: DataFrame) -> DataFrame:
    """``file, file_id, industry, confidence`` for every file of ``words``, learnt from ``examples``.

    ``confidence`` is the guess's part of all that the words say.  Files whose words
    say too little (:data:`LEAST_SAID`) get the one with the most examples, with its share of them.
    Ties go to the smaller name.  Without examples there are no rows.
    """
    weights = stored(word_weights(examples))
    by_chance = weights.groupBy("industry").agg(F.sum(F.col("weight") * F.col("usual")).cast("bigint").alias("by_chance"))
    lengths = words.groupBy("file").agg(F.sum("n").alias("n_words"))
    sums = words.join(weights, "word").groupBy("file", "industry").agg(F.sum(F.col("n") * F.col("weight")).alias("said"))
    beyond = (F.col("said") - F.col("n_words") * F.col("by_chance")).alias("score")
    said = sums.join(by_chance, "industry").join(lengths, "file").select("file", "industry", "n_words", beyond)
    said = said.where(F.col("score") >= F.col("n_words") * int(LEAST_SAID / UNIT))
    best = said.groupBy("file").agg(
        F.min_by("industry", F.struct(-F.col("score"), "industry")).alias("industry"),
        (F.max("score") / F.sum("score")).alias("confidence"),
    )
    sizes = examples.groupBy("industry").agg(F.count_distinct("file").alias("n"))
    usual = sizes.agg(F.min_by(F.struct("industry", "n"), F.struct(-F.col("n"), "industry")).alias("most"), F.sum("n").alias("n"))
    fallback = usual.select(F.struct(F.col("most.industry").alias("industry"), (F.col("most.n") / F.col("n")).alias("confidence"))).scalar()
    found = words.select("file", "file_id").distinct().join(best, "file", "left").select("*", fallback.alias("usual"))
    guess = found.select(
        "file", "file_id", F.coalesce("industry", "usual.industry").alias("industry"), F.coalesce("confidence", "usual.confidence").alias("confidence")
    )
    return guess.where("industry is not null")


def unlisted_industries(files: DataFrame) -> DataFrame:
    """``file_id, industry, confidence`` for every file that lists no industry."""
    words = stored(blogger_words(files))
    listed = F.col("industry").isNotNull()
    return guessed_industries(words.where(~listed).drop("industry"), words.where(listed)).drop("file")


def guess_accuracy(files: DataFrame) -> DataFrame:
    """``industry, n_files, n_right, accuracy`` on one in five examples, kept out of the learning."""
    words = stored(blogger_words(files.where(listed_industry(F.col("file_name")).isNotNull())))
    held_out = F.pmod(F.xxhash64("file_id"), F.lit(HELD_OUT)) == 0
    tested = words.where(held_out)
    guesses = guessed_industries(tested.drop("industry"), words.where(~held_out)).select("file", F.col("industry").alias("guess"))
    right = F.count_if(F.col("guess") == F.col("industry"))
    compared = tested.select("file", "industry").distinct().join(guesses, "file").groupBy("industry")
    return compared.agg(F.count(F.lit(1)).alias("n_files"), right.alias("n_right")).select("*", (F.col("n_right") / F.col("n_files")).alias("accuracy"))
