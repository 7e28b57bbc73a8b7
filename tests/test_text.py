"""Word counting, tokens, cleaning and the additive hash against plain Python."""

import os
import re
import string
from collections import Counter

import pandas as pd
import pytest

from plain_rows import rows
from tessera.operators import words

PUNCT = re.compile("[" + re.escape(string.punctuation) + "]")

SENTENCES = [
    "Seven grey boats left the harbour before dawn",
    "The baker weighs flour, salt and water; the oven does the rest",
    "Rain fell on the roof, on the road and on the river",
    "No map shows the old quarry",
    "A lamp, a chair - and nothing else in the room!",
    "Boats return when the tide turns.",
]

# Made-up lines with the awkward cases: NULL, blanks, tabs, CR, no-break and em
# spaces, information separators, typographic quotes, accents, emoji, repeats.
ODD_LINES = [
    None,
    "",
    "   ",
    "\t\r\n",
    "  Padded   line\twith\ttabs  ",
    "Don't stop—“quoted” «guillemets» and it's fine.",
    "Ünïcödé WORDS and ÉCOLE école",
    "emoji 😀 and 😀😀 plus snake_case and a-b-c",
    "no break em\x1cfile\x1dsep",
    "end. end end, END!",
    "end. end end, END!",
    "русский текст Текст",
]


def python_words(line):
    return PUNCT.sub(" ", line).lower().split() if line is not None else []


def lines_df(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")


def test_ten_sentences_golden_counts(spark):
    counts = dict(rows(words.word_count(lines_df(spark, SENTENCES))))
    assert sum(counts.values()) == 54
    assert len(counts) == 39
    assert (counts["the"], counts["and"], counts["on"], counts["boats"], counts["a"]) == (10, 3, 3, 2, 2)


@pytest.mark.parametrize("lines", [SENTENCES, ODD_LINES])
def test_word_count_matches_python(spark, lines):
    expected = Counter(w for line in lines for w in python_words(line))
    assert Counter(dict(rows(words.word_count(lines_df(spark, lines))))) == expected


def test_word_count_uncleaned_keeps_punctuation(spark):
    expected = Counter(w for line in ODD_LINES if line for w in line.lower().split())
    got = dict(rows(words.word_count_uncleaned(lines_df(spark, ODD_LINES))))
    assert Counter(got) == expected
    assert "end." in got and "end" in got


def test_term_frequency_and_tokens(spark):
    df = lines_df(spark, ODD_LINES)
    expected = sorted(
        (i, w, n) for i, line in enumerate(ODD_LINES) for w, n in Counter(python_words(line)).items()
    )
    assert sorted(rows(words.term_frequency(df))) == expected
    # Rows sharing an id are merged into one count per word.
    shared = spark.createDataFrame([(1, "a b a"), (1, "a c"), (2, None), (2, "")], "line_id long, line string")
    assert sorted(rows(words.term_frequency(shared))) == [(1, "a", 3), (1, "b", 1), (1, "c", 1)]
    long_line = " ".join(f"w{k % 97}" for k in range(20_000))
    counts = dict((w, n) for _, w, n in rows(words.term_frequency(lines_df(spark, [long_line]))))
    assert counts == Counter(long_line.split())
    tokens = sorted(rows(words.line_tokens(df)))
    expected_tokens = sorted(
        (i, p + 1, w) for i, line in enumerate(ODD_LINES) for p, w in enumerate(python_words(line))
    )
    assert tokens == expected_tokens


def test_clean_and_collapse(spark):
    df = lines_df(spark, ODD_LINES)
    cleaned = dict(rows(words.clean_text(df)))
    collapsed = dict(rows(words.collapse_ws(df)))
    for i, line in enumerate(ODD_LINES):
        if line is None:
            assert cleaned[i] is None and collapsed[i] is None
            continue
        assert cleaned[i] == PUNCT.sub(" ", line)
        assert len(cleaned[i]) == len(line)
        assert collapsed[i] == re.sub(r"\s+", " ", line)
    assert collapsed[4] == " Padded line with tabs "
    assert collapsed[3] == " "


def test_additive_bucket(spark):
    vocab = spark.createDataFrame([("abc",), ("cba",), ("😀",), ("é",)], "word string")
    got = {w: (s, b3, b128) for w, s, b3, b128 in rows(words.additive_buckets(vocab))}
    for w, (s, b3, b128) in got.items():
        assert s == sum(ord(c) for c in w)
        assert (b3, b128) == (s % 3, s % 128)
    assert got["abc"] == got["cba"]
    assert got["😀"][0] == 0x1F600


def test_word_count_on_odd_table(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    from tessera.plans import text_jobs

    table = pd.read_parquet(os.path.join(folder, "text_lines.parquet"))
    expected = Counter(w for line in table["line"] for w in python_words(line))
    assert Counter(dict(rows(text_jobs.word_count(spark, folder)))) == expected
