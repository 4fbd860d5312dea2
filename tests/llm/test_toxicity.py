import random

import numpy as np
import pyarrow as pa
from conftest import sentence

from shopgrid.llm import toxicity
from shopgrid.llm.toxicity import fit_examples, score_toxicity, unlike_examples, without_toxic

LABEL = "doc_id long, toxic int, text string, score double"


def labelled(spark, count):
    """Made up for the test: a document is toxic if it has words of a small list."""
    rng, vocabulary = random.Random(8), sentence(random.Random(9), 400).split()
    docs, labels = [], []
    for i in range(count):
        words, toxic = rng.choices(vocabulary, k=rng.randint(20, 80)), i % 5 == 0
        docs.append((i, " ".join(words + rng.choices(["grumbly", "snarling", "vexed", "wrathful"], k=3 * toxic))))
        labels.append((i, int(toxic), None, None))
    return spark.createDataFrame(docs, "doc_id long, text string"), labels


def test_held_out_labels_and_exact_neighbours(spark):
    docs, labels = labelled(spark, 1500)
    index = fit_examples(docs, spark.createDataFrame(labels[:1000], LABEL))
    found = {r.doc_id: r.score for r in score_toxicity(docs, index).collect()}
    right = [(found[i] >= 0.5) == bool(toxic) for i, toxic, _, _ in labels[1000:]]
    assert sum(right) >= 0.98 * len(right)
    # the blocks that are skipped hold no nearer example
    vectors, n = index.vectors_by_term, 0
    for text in [r.text for r in docs.limit(200).collect()]:
        owner, term, count = toxicity._counts(pa.array([text]), index.vocabulary)
        if len(term):
            weight = index._unit(owner, term, count, 1)
            want = np.sort(weight @ vectors[term])[::-1][:toxicity.NEIGHBOURS]
            assert np.allclose(index.nearest(term, weight)[1], want[want > 0], atol=1e-5)
            n += 1
    assert n >= 30


def test_only_near_copies_count_once(spark):
    """Made up for the test: a footer that unlike texts share, and copies whose labels differ."""
    rng = random.Random(10)
    footer = sentence(rng, 30)
    rows = [(i, f"{sentence(rng, 60)} {footer}", 0) for i in range(300)]
    page = sentence(rng, 200)
    rows += [(1000, page, 0), (1001, page + " more", 1), (1002, page, 1), (1003, page + " again", 0)]
    rows += [(2000, "", 0), (2001, None, 1), (2002, " ", 0)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    found = {r.doc_id: r.toxic for r in unlike_examples(examples).collect()}
    assert found == dict.fromkeys(range(300), 0) | {1001: 1, 2000: 0, 2001: 1, 2002: 0}


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, None, None), (1, 0, None, None), (5, 0, None, None), (6, None, None, None), (None, 1, None, None), (7, 7, None, None)], LABEL)
    index = fit_examples(odd_docs, labels)
    found = score_toxicity(odd_docs, index).collect()
    assert len(found) == 12 and all(0 <= r.score <= 1 for r in found)
    assert without_toxic(odd_docs, index, 2.0).count() == 12 and without_toxic(odd_docs, index).columns == odd_docs.columns
    untaught = fit_examples(odd_docs, labels.limit(0))
    assert without_toxic(odd_docs, untaught).count() == 12
    assert score_toxicity(no_docs, fit_examples(no_docs, labels)).count() == 0
