"""Conditional random fields over the telling words of documents.

Most words of a corpus can be no entity: nothing in or around them tells of one.  Only the telling words are tagged; their neighbours serve as features.  A
field scores each word's label from its features and each pair of linked labels
from the kind of their link.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tessera.llm.sparse import SparseRows, adam
from tessera.llm.textblocks import WordBlock

FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS

SHAPES = bytes.maketrans(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0" * 10 + b"a" * 26 + b"A" * 26
)
#: What stands between a name and its value says the same in signs and in words.
LINKS = dict.fromkeys((b"=", b":", b":=", b"->", b"is", b"was", b"are"), b"=")
REPEATS = re.compile(rb"(.)\1+", re.DOTALL)


@dataclass
class Tokens:
    """Telling words of the documents of a batch."""

    rows: np.ndarray  # document of each
    words: np.ndarray  # its place among the document's words
    starts: np.ndarray  # bytes in the document
    ends: np.ndarray
    texts: list[bytes]
    features: SparseRows

    @property
    def chain(self) -> np.ndarray:
        """Pairs of tokens that are neighbouring words of one document."""
        near = np.flatnonzero((np.diff(self.rows) == 0) & (np.diff(self.words) == 1))
        return np.stack([near, near + 1], 1)


def shape(word: bytes) -> bytes:
    """Letters and digits by kind, runs of one kind once: ``Ab-123`` gives ``Aa-0``."""
    return REPEATS.sub(rb"\1", word.translate(SHAPES))


def holding(block: WordBlock, marked: np.ndarray) -> np.ndarray:
    """How many marked bytes each word of a block holds."""
    counts = np.append(0, np.cumsum(marked))
    return counts[block.ends] - counts[block.starts]


def telling_words(block: WordBlock, marks: np.ndarray | Callable[[WordBlock], np.ndarray], describe: Callable[[bytes], list[bytes]]) -> Tokens:
    """Telling words of a block, with features of themselves, their neighbours and document.

    They hold a byte of ``marks``, or else ``marks`` gives each word's kind, 0 for those that tell nothing.
    """
    kinds = marks(block) if callable(marks) else holding(block, marks[block.data]) > 0
    held = np.flatnonzero(kinds)
    rows, first = block.rows[held], block.first_words
    crowd = np.bincount(rows, minlength=block.n_rows)
    raw = block.data
    text = lambda i, row: raw[block.starts[i] : block.ends[i]].tobytes().lower() if first[row] <= i < first[row + 1] else b""
    texts, features, bounds = [], [], [0]
    for i, row in zip(held, rows):
        word = raw[block.starts[i] : block.ends[i]].tobytes()
        texts.append(word)
        known = [
            b"shape " + shape(word),
            b"length %d" % min(len(word).bit_length(), 8),
            b"before " + text(i - 1, row).strip(b".,;!?"),
            b"two before " + text(i - 2, row).strip(b".,;!?"),
            b"shape after " + shape(text(i + 1, row)),
            b"document tokens %d" % int(crowd[row]).bit_length(),
            b"document length %d" % int(first[row + 1] - first[row]).bit_length(),
            b"any",
            *describe(word),
        ]
        if callable(marks):
            before = text(i - 1, row).strip(b".,;!?")
            known[2] = b"before " + LINKS.get(before, before)
            kind = b"kind %d " % kinds[i]
            known += [kind, kind + known[0], kind + known[1]]  # alone, with the word's shape and with its length
        features.extend(zlib.crc32(f) % FEATURES for f in known)
        bounds.append(len(features))
    base = block.offsets[rows]
    values = SparseRows(np.array(bounds), np.array(features, np.int64), np.ones(len(features), np.float32))
    return Tokens(rows, held - first[rows], block.starts[held] - base, block.ends[held] - base, texts, values)


@dataclass
class RandomField:
    """Weights of features by label and, for each kind of link, of pairs of labels."""

    weights: np.ndarray
    links: np.ndarray  # kinds x labels x labels

    def scores(self, features: SparseRows) -> np.ndarray:
        return features.times(self.weights).astype(np.float64)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def fit_field(features: SparseRows, labels: np.ndarray, edges: list[np.ndarray], n_labels: int, steps: int = 80, penalty: float = 1e-4) -> RandomField:
    """Fit by pseudo-likelihood: each label given its features and the labels it is linked to.

    ``edges`` holds the linked pairs of each kind.
    """
    field = RandomField(np.zeros((FEATURES, n_labels), np.float32), np.zeros((len(edges), n_labels, n_labels), np.float32))
    if not len(labels):
        return field
    columns, truth = features.transposed(FEATURES), np.eye(n_labels, dtype=np.float32)[labels]

    def gradients() -> list[np.ndarray]:
        scores = features.times(field.weights)
        for pairs, link in zip(edges, field.links):
            np.add.at(scores, pairs[:, 0], link[:, labels[pairs[:, 1]]].T)
            np.add.at(scores, pairs[:, 1], link[labels[pairs[:, 0]]])
        error = (softmax(scores) - truth) / len(labels)
        found = [error[p[:, 0]].T @ truth[p[:, 1]] + truth[p[:, 0]].T @ error[p[:, 1]] for p in edges]
        return [columns.times(error) + penalty * field.weights, np.array(found, np.float32).reshape(field.links.shape) + penalty * field.links]

    adam([field.weights, field.links], gradients, steps, 0.1)
    return field


def viterbi(scores: np.ndarray, chain: np.ndarray, link: np.ndarray) -> np.ndarray:
    """Best labels of chains; ``chain`` pairs each token with the next of its chain."""
    follows = np.zeros(len(scores), bool)
    follows[chain[:, 1]] = True
    best, back = scores.copy(), np.zeros(scores.shape, np.int64)
    for i in np.flatnonzero(follows):
        step = best[i - 1][:, None] + link
        back[i] = step.argmax(0)
        best[i] += step.max(0)
    labels = best.argmax(1) if len(scores) else np.empty(0, np.int64)
    for i in np.flatnonzero(follows)[::-1]:
        labels[i - 1] = back[i][labels[i]]
    return labels


def marginals(scores: np.ndarray, edges: list[np.ndarray], links: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Probability of each label by loopy message passing over all links at once."""
    pairs = np.concatenate([np.empty((0, 2), np.int64), *edges])
    kind = np.repeat(np.arange(len(edges)), [len(e) for e in edges])
    if not len(pairs):
        return softmax(scores) if len(scores) else scores
    sender, receiver = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    potential = np.concatenate([links[kind], links[kind].transpose(0, 2, 1)])
    back = np.roll(np.arange(len(sender)), len(pairs))
    messages = np.zeros((len(sender), scores.shape[1]))
    for _ in range(rounds):
        belief = scores.copy()
        np.add.at(belief, receiver, messages)
        known = (belief[sender] - messages[back])[:, :, None] + potential
        top = known.max(1, keepdims=True)
        new = np.log(np.exp(known - top).sum(1)) + top[:, 0]
        messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
    belief = scores.copy()
    np.add.at(belief, receiver, messages)
    return softmax(belief)
