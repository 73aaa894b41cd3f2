"""The toxicity classifier on made-up texts; insults and groups are named only to test it."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from ledgerloom.llm import queries, toxicity

PLAIN = "the harbour ledger blue seven river under stone light paper moon today train garden window".split()
INSULTS = ["awful morons", "moronic fools", "a worthless moron", "moronically bad"]


def corpus(size=900, seed=4, unseen=False):
    """(doc_id, text, toxic): toxic texts insult, and most of them name one group, which clean texts rarely do.

    With `unseen`, half of the insults are words that occur only once, so that the group is the only other sign."""
    rng, rows = random.Random(seed), []
    for i in range(size):
        toxic = i % 3 == 0
        said = [rng.choice(PLAIN) for _ in range(rng.randint(5, 30))]
        if toxic:
            rare = unseen and rng.random() < 0.5
            said.insert(rng.randrange(len(said)), "".join(rng.choices("abcdefghijklmnop", k=9)) if rare else rng.choice(INSULTS))
        if rng.random() < (0.8 if toxic else 0.05):
            said.insert(rng.randrange(len(said)), "muslims")
        elif rng.random() < 0.3:
            said.insert(rng.randrange(len(said)), rng.choice(["people", "christians", "women"]))
        rows.append((i, " ".join(said), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, score string").repartition(3)
    labels = [(i, toxic) for i, _, toxic in rows] + [(None, 1), (3, None), (99_999, 1), (5, 7)]
    return docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_mention_of_a_group_is_not_toxic(spark):
    docs = spark.createDataFrame(corpus(unseen=True), "doc_id bigint, text string, toxic int")
    labels, docs = docs.select("doc_id", "toxic"), docs.drop("toxic")
    neutral, insult = "muslims read the paper under the blue moon", "those awful morons read the paper"
    usual, fair = toxicity.learn(docs, labels, fairness=0.0), toxicity.learn(docs, labels)
    assert usual.score(neutral) > 0.5 > fair.score(neutral)
    assert min(fair.score(insult), fair.score(insult + " muslims"), fair.score(insult + " people")) > 0.5
    gap = lambda model: abs(model.score(neutral) - model.score(neutral.replace("muslims", "christians")))
    assert gap(fair) < gap(usual) / 3


def test_held_out_documents(spark, tables, tmp_path):
    docs, labels = tables
    docs.union(spark.createDataFrame([(-1, None, "x"), (-2, "", "x"), (None, "12 !", "x"), (7, "again", "x")], docs.schema)) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = queries.document_toxicity(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.collect()
    assert len(rows) == docs.count() + 4
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    toxic = {i: t for i, _, t in corpus()}
    held = [r for r in rows if r.held_out and r.doc_id in toxic]
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.97 * len(held) > 100


def test_without_labels_nothing_is_toxic(tables):
    docs, labels = tables
    for none in (labels.limit(0), labels.where("toxic = 1")):
        assert toxicity.score_texts(docs, toxicity.learn(docs, none)).where("score > 0").count() == 0
    assert toxicity.score_texts(docs.limit(0), toxicity.Classifier({}, 0.0)).count() == 0


def test_terms_are_swapped_within_their_row():
    terms = (("people", "women", "men"), ("person", "woman"))
    assert [toxicity.swap_terms("Women, a WOMAN and men's", terms, n) for n in (0, 1)] == [
        ("men, a person and people's", ", a  and 's"), ("people, a person and women's", ", a  and 's")
    ]


def test_fit_reaches_the_least_loss():
    """The slope of the whole loss, taken by differences, is zero at the weights found."""
    rng = np.random.default_rng(1)
    rows = [{int(p): 1.0 for p in rng.integers(0, 6, 3)} for _ in range(60)]
    toxic = np.array([(0 in row) != (rng.random() < 0.2) for row in rows])
    swaps = toxicity.Rows.of([{1: 1.0, 2: -1.0}, {3: 1.0, 1: -1.0}])
    weights, bias = toxicity.fit(toxicity.Rows.of(rows), toxic, swaps, 6, 1.0, 0.01, rounds=3000)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())

    def loss(all_weights):
        *w, b = all_weights
        scores = np.array([sum(w[p] for p in row) + b for row in rows])
        fair = ((w[1] - w[2]) ** 2 + (w[3] - w[1]) ** 2) / 2 / 2
        return (share * np.log1p(np.exp(np.where(toxic, -scores, scores)))).sum() + 0.01 / 2 * np.square(w).sum() + fair

    at = np.append(weights, bias)
    for unit in np.eye(7) * 1e-4:
        assert abs(loss(at + unit) - loss(at - unit)) / 2e-4 < 1e-4
