"""Labels of random fields against an enumeration of all labellings, and what the fields find that no pattern covers."""

import os
from itertools import product

import numpy as np
import pytest

from tessera.llm import personal_data, secrets
from tessera.llm.crf import marginals, viterbi


def plain_weights(scores, edges, links):
    """Weight of every labelling."""
    n, k = scores.shape
    found = {}
    for labels in product(range(k), repeat=n):
        total = sum(scores[i, x] for i, x in enumerate(labels))
        found[labels] = total + sum(link[labels[a], labels[b]] for pairs, link in zip(edges, links) for a, b in pairs)
    return found


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(4)
    for _ in range(20):
        scores, link = rng.normal(size=(6, 3)), rng.normal(size=(3, 3)) * 2
        chain = np.array([(0, 1), (1, 2), (4, 5)])
        weights = plain_weights(scores, [chain], [link])
        assert tuple(viterbi(scores, chain, link)) == max(weights, key=weights.get)


def test_messages_give_the_shares_of_all_labellings():
    """Without loops, message passing is exact."""
    rng = np.random.default_rng(6)
    for _ in range(10):
        scores, links = rng.normal(size=(6, 3)), rng.normal(size=(2, 3, 3))
        edges = [np.array([(0, 1), (2, 3)]), np.array([(0, 2), (2, 5)])]
        weights = plain_weights(scores, edges, links)
        total = sum(map(np.exp, weights.values()))
        expected = [[sum(np.exp(w) for x, w in weights.items() if x[i] == k) / total for k in range(3)] for i in range(6)]
        assert np.allclose(marginals(scores, edges, links, rounds=60), expected, atol=1e-6)


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).select("doc_id", "text")


def found(spark, find, field, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[(s.kind, t[s.start : s.end]) for s in r.spans] for t, r in zip(texts, find(rows, field).orderBy("doc_id").collect())]


# All numbers, names and secrets in these texts are made up.
def test_a_bare_repeat_is_personal_data_too(spark, stored):
    field = personal_data.train_personal_data(stored)
    called = "Please call +1 (555) 010-4477 before noon. If nobody answers there, then try 010-4477 once more later."
    clean = ["We counted 010-4477 boxes and 12 more in hall 7.", "In 1998 there were 300 of them, in 2004 only 25.", "no numbers at all", None, ""]
    got = found(spark, personal_data.find_personal_data, field, [called, *clean])
    assert got[0] == [("phone", "+1 (555) 010-4477"), ("phone", "010-4477")]
    assert got[1:] == [[]] * len(clean)


def test_a_spoken_secret_is_found(spark, stored):
    field = secrets.train_secrets(stored)
    told = "For the old server the passphrase is Correct-Horse-Battery and nobody should know."
    clean = ["The password is required for all of us.", "A secret is something that you keep to yourself.", "Well-known and up-to-date words, 12 of them.", None]
    got = found(spark, secrets.find_secrets, field, [told, *clean])
    assert got[0] == [("secret", "Correct-Horse-Battery")]
    assert got[1:] == [[]] * len(clean)
