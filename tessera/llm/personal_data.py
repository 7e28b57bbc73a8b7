"""Personal data by a skip-chain conditional random field beside known patterns.

Words that hold a digit or an at sign are labelled e-mail, IP address, card,
phone or nothing.  Neighbouring words are linked, and so are distant words of a
document that are alike: the same digits or the same letters, however written.
Messages passed along both kinds of links settle on labels that agree across the
document, so that a number which is plainly a phone in one place is known as one
where it stands bare.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.llm.crf import RandomField, Tokens, fit_field, marginals
from tessera.llm.entities import SAMPLE_DOCUMENTS, SPAN, Span, sampled_tokens, span_report, spans_of
from tessera.llm.textblocks import WordBlock, from_text, shared
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: A label must be this likely to add a span.
SURE = 0.9

LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Everything that numbers are made of; no match leaves such a stretch.
NUMBERS = re.compile(rb"[0-9+][\x20().0-9+-]*")
IP = re.compile(rb"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGITS = bytes(c for c in range(256) if not 48 <= c < 58)
MARKS = np.zeros(256, bool)
MARKS[48:58] = True
MARKS[64] = True
EDGES = b"\"'`.,;:!?[]{}<>#$%&*"


def digits(text: bytes) -> bytes:
    return text.translate(None, NO_DIGITS)


def luhn(number: bytes) -> bool:
    """Whether the digits pass the check that card numbers do."""
    values = [c - 48 for c in reversed(number)]
    return (sum(values[0::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: bytes) -> Iterator[Span]:
    """Addresses from left to right: around each at sign, all that a local part may hold and a dotted domain."""
    done, at = 0, text.find(b"@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            start = at
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield "email", start, done
        at = text.find(b"@", max(at + 1, done))


def known_personal_data(text: bytes) -> list[Span]:
    """Spans of the known patterns; each pattern's matches don't overlap, and those that fail its check are dropped."""
    found = [*emails(text)]
    for numbers in NUMBERS.finditer(text):
        at = numbers.span()
        if at[1] - at[0] >= 7:
            found += [("ip", *m.span()) for m in IP.finditer(text, *at) if all(len(p.lstrip(b"0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(b"."))]
            found += [("card", *m.span()) for m in CARD.finditer(text, *at) if 14 <= len(d := digits(m[0])) <= 19 and luhn(d)]
            found += [("phone", *m.span()) for m in PHONE.finditer(text, *at) if 10 <= len(digits(m[0])) <= 15]
    return found


def describe(word: bytes) -> list[bytes]:
    number = digits(word)
    parts = word.strip(EDGES).split(b".")
    return [
        b"digits %d" % min(len(number), 20),
        b"check %d" % (14 <= len(number) <= 19 and luhn(number)),
        b"octets %d" % (len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)),
        b"at %d" % (b"@" in word),
        b"plus %d" % word.startswith(b"+"),
    ]


def label(tokens: Tokens, spans: dict[int, list[Span]]) -> np.ndarray:
    """Place of the known span's kind, from 1; 0 for none."""
    held = zip(tokens.rows, tokens.starts, tokens.ends)
    return np.array([next((1 + KINDS.index(k) for k, s, e in spans[row] if s < end and e > start), 0) for row, start, end in held], np.int64)


def repeated(text: bytes, spans: list[Span]) -> tuple[bytes, list[Span]]:
    """``text`` with its entities told again, numbers by their last seven digits, among other numbers of that form."""
    again, found = bytearray(text), list(spans)
    for kind, start, end in spans:
        number, told = digits(text[start:end]), text[start:end]
        if kind in ("phone", "card"):
            told = number[-7:-4] + b"-" + number[-4:]
            again += b" Not %s-%s but " % (number[-3:], number[:4])
        again += b" then once more "
        found.append((kind, len(again), len(again) + len(told)))
        again += told + b" as said."
    return bytes(again), found


def alike(tokens: Tokens) -> np.ndarray:
    """Pairs of distant words of one document that are alike: same last seven digits, or same letters in any case.

    Each word is paired with the one before it that is like it, so links grow
    with the words and messages still reach all of them.
    """
    last: dict[tuple[int, bytes], int] = {}
    pairs = []
    for i, (row, word) in enumerate(zip(tokens.rows, tokens.texts)):
        number = digits(word)
        name = number[-7:] if len(number) >= 7 and b"@" not in word else word.strip(EDGES).lower()
        if (before := last.get((row, name))) is not None and tokens.words[i] > tokens.words[before] + 1:
            pairs.append((before, i))
        last[row, name] = i
    return np.array(pairs, np.int64).reshape(-1, 2)


def tagged(field: RandomField, tokens: Tokens) -> Iterator[tuple[int, Span]]:
    """Row and place of each entity of which the field is sure; neighbours of one kind are one entity."""
    likely = marginals(field.scores(tokens.features), [tokens.chain, alike(tokens)], field.links)
    if not len(likely):
        return
    kind = np.where(likely.max(1) >= SURE, likely.argmax(1), 0)
    i = 0
    while i < len(kind):
        j = i
        while j + 1 < len(kind) and kind[j + 1] == kind[i] and tokens.rows[j + 1] == tokens.rows[i] and tokens.words[j + 1] == tokens.words[j] + 1:
            j += 1
        if kind[i]:
            start = tokens.starts[i] + len(tokens.texts[i]) - len(tokens.texts[i].lstrip(EDGES))
            end = tokens.ends[j] - len(tokens.texts[j]) + len(tokens.texts[j].rstrip(EDGES))
            if end > start:
                yield int(tokens.rows[i]), (KINDS[kind[i] - 1], int(start), int(end))
        i = j + 1


def worth_a_look(block: WordBlock) -> np.ndarray:
    return np.add.reduceat(MARKS[block.data], block.offsets[:-1], dtype=np.int64) > 0


def train_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> RandomField:
    """Fit the field on at most ``sample_documents`` documents."""
    tokens, labels = sampled_tokens(documents, key, text, sample_documents, MARKS, describe, known_personal_data, label, repeated)
    return fit_field(tokens.features, labels, [tokens.chain, alike(tokens)], 1 + len(KINDS), steps=300, penalty=1e-5)


def text_spans(load: Callable[[], RandomField], text: pa.Array) -> pa.Array:
    """The spans of each text; ``load`` gives the field."""
    return spans_of(text, MARKS, describe, worth_a_look, known_personal_data, lambda tokens: tagged(load(), tokens), KINDS)


def find_personal_data(documents: DataFrame, field: RandomField, text: str = "text") -> DataFrame:
    """``documents`` with ``spans``: ``kind, start, end, base`` of all personal data, in code points.

    Matches of the known patterns have ``base`` set; the field adds others
    elsewhere.  Null and empty texts have none; very long ones are searched whole,
    repeated rows alike.  A column named ``spans`` is replaced.
    """
    load = shared(documents.sparkSession, field)
    return documents.withColumn("spans", from_text(lambda texts: text_spans(load, texts), T.ArrayType(SPAN))(text))


def masked(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; spans that overlap are replaced as one."""
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]]) if parts else text


def mask_personal_data(documents: DataFrame, field: RandomField, text: str = "text") -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced by its kind; all else stays as it is.

    Null texts stay null.  No row is dropped, and an empty table stays empty.
    """
    load = shared(documents.sparkSession, field)

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py(), s.as_py()) if len(s) else t.as_py() for t, s in zip(texts, text_spans(load, texts))], pa.string())

    return documents.withColumn(text, from_text(compute, T.StringType())(text))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return span_report(find_personal_data(documents, train_personal_data(documents)), "doc_id", KINDS)
