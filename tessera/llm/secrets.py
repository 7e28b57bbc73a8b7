"""Secret scan: a linear-chain conditional random field beside known patterns.

Words that hold a digit, look random or follow the name of a credential are
tagged, with their neighbours, as the begin of a secret, its inside, or outside,
from their shape, the words around them and features of the document.  The best
labels of each run of such words come from the Viterbi algorithm.  The
field learns from secrets that the patterns know, by what surrounds them and
what they look like, and so finds others that no pattern covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.llm.crf import RandomField, Tokens, fit_field, holding, viterbi
from tessera.llm.entities import SAMPLE_DOCUMENTS, SPAN, Span, sampled_tokens, span_report, spans_of
from tessera.llm.textblocks import WordBlock, shared, with_columns
from tessera.sources.tables import read_table

KINDS = ("assign", "access", "hex", "secret")
OUTSIDE, BEGIN, INSIDE = range(3)

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
#: Assigned names begin with one of these.
NAMES = (b"passw", b"secret", b"token", b"api")
#: Words that name a credential, whether or not an assignment follows.
CREDENTIAL = re.compile(rb"pass(?:word|wd|phrase|code)|secret|token|credential|(?:api|access|private)[_-]?key", re.IGNORECASE)
#: So many words after such a name are tagged.
REACH = 3
#: Words of mixed case or with symbols inside look random from this length on, and any word from the second.
RANDOM_LENGTH, LONG_LENGTH = 8, 24
LOWER, UPPER, DIGITS, SYMBOLS = np.zeros((4, 256), bool)
LOWER[97:123] = UPPER[65:91] = DIGITS[48:58] = True
SYMBOLS[list(b"!#$%&*+-/=?@^_|~")] = True
EDGES = b"\"'`.,;:!?()[]{}<>#$%&*"


def known_secrets(text: bytes) -> list[Span]:
    """Spans of the known patterns; each pattern's matches don't overlap, and those too short are dropped."""
    lower = text.lower()
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if any(n in lower for n in NAMES) else []
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(block: WordBlock) -> np.ndarray:
    """Kind of each word that may belong to a secret: 1 beside such a word, 2 random, 3 after a credential's name, 4 both."""
    data, lengths = block.data, block.ends - block.starts
    lower, upper, symbol = LOWER[data], UPPER[data], SYMBOLS[data]
    # capitals inside a word: after a small letter, or after a symbol that follows a letter
    inside = np.zeros(len(data), bool)
    inside[1:] = upper[1:] & lower[:-1]
    inside[2:] |= upper[2:] & symbol[1:-1] & (lower | upper)[:-2]
    between = np.zeros(len(data), bool)
    between[1:-1] = symbol[1:-1] & (lower | upper)[:-2] & (lower | upper)[2:]
    random = (lengths >= RANDOM_LENGTH) & ((holding(block, inside) > 0) | (holding(block, between) > 1)) | (lengths >= LONG_LENGTH)
    chosen = random | (holding(block, DIGITS[data]) > 0)
    kinds, same = chosen.astype(np.int64), block.rows[1:] == block.rows[:-1]
    kinds[1:] |= chosen[:-1] & same
    kinds[:-1] |= chosen[1:] & same
    names = np.unique(np.searchsorted(block.starts, [m.start() for m in CREDENTIAL.finditer(data)], side="right") - 1).astype(np.int64)
    kinds[names] = 1
    kinds[chosen] = 2
    for step in range(1, REACH + 1):
        after = names[names + step < len(kinds)]
        after = after[block.rows[after + step] == block.rows[after]] + step
        kinds[after] = np.where(chosen[after], 4, 3)
    return kinds


def describe(word: bytes) -> list[bytes]:
    """How random a word looks, and of which letters it is made."""
    core = word.strip(EDGES)
    value = re.split(rb"[:=]", core)[-1]
    kinds = sum(map(bool, (re.search(p, value) for p in (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[^A-Za-z0-9]"))))
    changes = len(re.findall(rb"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", value))
    return [
        b"value length %d" % min(len(value) // 4, 12),
        b"distinct %d" % min(len(set(value)) // 3, 8),
        b"kinds %d" % kinds,
        b"changes %d" % min(changes, 8),
        b"hex %d" % bool(re.fullmatch(rb"[0-9a-fA-F]+", value)),
        b"names a credential %d" % bool(CREDENTIAL.search(core)),
    ]


def known_values(text: bytes) -> list[Span]:
    """The known secrets without the names that they are assigned to."""
    return [(kind, ASSIGN.match(text, start).start(2) if kind == "assign" else start, end) for kind, start, end in known_secrets(text)]


def label(tokens: Tokens, spans: dict[int, list[Span]]) -> np.ndarray:
    """Begin and inside of the known secrets."""
    labels, last = np.zeros(len(tokens.rows), np.int64), None
    for i, (row, start, end) in enumerate(zip(tokens.rows, tokens.starts, tokens.ends)):
        at = next((s for s in spans[row] if s[1] < end and s[2] > start), None)
        if at:
            labels[i] = INSIDE if (row, at) == last else BEGIN
        last = (row, at) if at else None
    return labels


#: Names to tell a secret by in a sentence, what may be said of one instead, and letters to write digits with.
SPOKEN = (b"passphrase", b"password", b"access token", b"secret", b"private key", b"passcode")
HARMLESS = (b"required", b"optional", b"missing", b"well-known", b"up-to-date", b"safe")
AS_LETTERS = bytes.maketrans(b"0123456789", b"kQzWxJvHyG")


def spoken(text: bytes, spans: list[Span]) -> tuple[bytes, list[Span]]:
    """Sentences that tell the text's secrets without assignment: as they are, in letters alone, and as a phrase
    of its words.  Harmless sentences about credentials, and such phrases elsewhere, stand between them."""
    words = re.findall(rb"[a-z]{4,9}", text)[:60] or [b"word"]
    told, found = bytearray(), []
    for k, (_, start, end) in enumerate(spans):
        value = text[start:end]
        phrases = [b"-".join(words[(7 * k + 3 * i + j) % len(words)].capitalize() for j in range(2 + k % 3)) for i in range(2)]
        for i, secret in enumerate((value, value.translate(AS_LETTERS)[: 10 + len(value) % 20], phrases[0])):
            told += b"The %s is " % SPOKEN[(len(value) + k + i) % len(SPOKEN)]
            found.append(("secret", len(told), len(told) + len(secret)))
            told += b"%s and so on. Your %s is %s for %s now. " % (secret, SPOKEN[(k + i) % len(SPOKEN)], HARMLESS[(k + 2 * i) % len(HARMLESS)], phrases[1])
    return bytes(told), found


def tagged(field: RandomField, tokens: Tokens) -> Iterator[tuple[int, Span]]:
    """Row and place of each secret that the field tags, without quotes and punctuation around it."""
    labels = viterbi(field.scores(tokens.features), tokens.chain, field.links[0])
    starts = np.flatnonzero(labels == BEGIN)
    for i in starts:
        j = i
        while j + 1 < len(labels) and labels[j + 1] == INSIDE and tokens.rows[j + 1] == tokens.rows[i] and tokens.words[j + 1] == tokens.words[j] + 1:
            j += 1
        start = tokens.starts[i] + len(tokens.texts[i]) - len(tokens.texts[i].lstrip(EDGES))
        end = tokens.ends[j] - len(tokens.texts[j]) + len(tokens.texts[j].rstrip(EDGES))
        if end > start:
            yield int(tokens.rows[i]), ("secret", int(start), int(end))


def worth_a_look(block: WordBlock) -> np.ndarray:
    """Rows that may hold a known secret: an assignment, or a word long enough for a key."""
    assigns = np.add.reduceat((block.data == 0x3A) | (block.data == 0x3D), block.offsets[:-1], dtype=np.int64) > 0
    assigns[block.rows[block.ends - block.starts >= 20]] = True
    return assigns


def train_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> RandomField:
    """Fit the field on at most ``sample_documents`` documents."""
    tokens, labels = sampled_tokens(documents, key, text, sample_documents, candidates, describe, known_values, label, spoken)
    return fit_field(tokens.features, labels, [tokens.chain], 3)


def find_secrets(documents: DataFrame, field: RandomField, text: str = "text") -> DataFrame:
    """``documents`` with ``spans``: ``kind, start, end, base`` of every secret, in code points.

    Matches of the known patterns have ``base`` set; the field adds spans of
    kind ``secret`` elsewhere.  Null and empty texts have none; very long ones are
    searched whole, repeated rows alike.  A column named ``spans`` is replaced.
    """
    load = shared(documents.sparkSession, field)
    column = documents.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [spans_of(batch.column(column), candidates, describe, worth_a_look, known_secrets, lambda tokens: tagged(load(), tokens), KINDS)]

    return with_columns(documents, [T.StructField("spans", T.ArrayType(SPAN))], compute)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return span_report(find_secrets(documents, train_secrets(documents)), "doc_id", KINDS[:3])
