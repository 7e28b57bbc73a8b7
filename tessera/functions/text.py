"""Column expressions for text: cleaning, white space, tokens and the additive hash.

All are native Spark expressions so they stay inside whole-stage code generation
(higher-order functions excepted, which still run in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as four
# code-point ranges: 0x21-0x2F, 0x3A-0x40, 0x5B-0x60, 0x7B-0x7E.
ASCII_PUNCT_CLASS = r"[!-/:-@\[-`{-~]"

# White space as Python's str.split() sees it: every Unicode White_Space
# character plus the four information separators U+001C..U+001F.
WS_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"

# Word characters for whole-word matching: Unicode letters, digits, underscore.
WORD_CLASS = r"[\p{L}\p{N}_]"
NON_WORD_CLASS = r"[^\p{L}\p{N}_]"


def clean_punct(col: Column) -> Column:
    """Replace each ASCII punctuation character by exactly one space (NULL stays NULL)."""
    return F.regexp_replace(col, ASCII_PUNCT_CLASS, " ")


def collapse_ws(col: Column) -> Column:
    """Replace each maximal run of white space by one ordinary space, without trimming."""
    return F.regexp_replace(col, WS_RUN, " ")


def split_ws(col: Column) -> Column:
    """Split at runs of white space and drop empty pieces (Python ``str.split()``)."""
    return F.filter(F.split(col, WS_RUN, -1), lambda piece: F.length(piece) > 0)


def word_tokens(line: Column) -> Column:
    """Tokens of the word-count job: punctuation to spaces, lower-case, white-space split."""
    return split_ws(F.lower(clean_punct(line)))


def raw_tokens(line: Column) -> Column:
    """Tokens of the generic job class: white-space split, lower-case, punctuation kept."""
    return split_ws(F.lower(line))


def code_point_sum(col: Column) -> Column:
    """Sum of the Unicode code points of a string's characters, as BIGINT.

    ``split(s, '')`` yields one element per code point (a supplementary
    character stays whole) and ``ascii`` returns its full code point.
    """
    chars = F.filter(F.split(col, "", -1), lambda c: F.length(c) > 0)
    return F.aggregate(chars, F.lit(0).cast("bigint"), lambda acc, c: acc + F.ascii(c).cast("bigint"))


def additive_bucket(col: Column, buckets: int) -> Column:
    """Bucket of a key by the additive hash: code-point sum modulo ``buckets``."""
    return F.pmod(code_point_sum(col), F.lit(buckets)).cast("int")
