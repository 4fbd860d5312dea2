import random

import numpy as np
import pyarrow as pa

from shopgrid.llm import language
from shopgrid.llm.language import LanguageModel, fit_languages, forward_backward, identify_languages, label_shares

SYLLABLES = {"aa": "ka to mi ra shi no".split(), "bb": "schl ung ber ein keit ver".split(), "cc": "eux oir é tre ai ch".split()}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def test_held_out_texts_and_switches(spark):
    rng = random.Random(10)
    docs = [(i, text(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(sorted(SYLLABLES) * 150)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = fit_languages(frame.where("doc_id < 300"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(frame, model).collect()}
    assert sum(found[i] == lang for i, _, lang in docs[300:]) >= 148
    shares = model.word_shares(pa.array([text(rng, "aa", 20) + " " + text(rng, "bb", 20)]))
    assert np.mean(shares.argmax(axis=1) == np.repeat([0, 1], 20)) > 0.95


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    total = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total[np.arange(4), path] += weight
    _, ahead, back = forward_backward(scores, np.ones((1, 4), dtype=bool), moves)
    assert np.allclose(label_shares(ahead, back)[0], total / total.sum(axis=1, keepdims=True))


def test_cuts_between_chains_and_parts_do_not_show(monkeypatch):
    rng = np.random.default_rng(2)
    model = LanguageModel([f"l{i}" for i in range(5)])
    model.weights[:], model.moves[:] = rng.normal(0, 0.3, model.weights.shape), 2 * np.eye(5)
    words = ["".join(rng.choice(list("abcdeé"), 4)) for _ in range(500)]
    texts = pa.array([" ".join(words), None, "ab", " ".join(words[:70])])
    found = model.word_shares(texts), model.predict(texts)[1]
    monkeypatch.setattr(language, "HELD", 1000)
    assert np.allclose(model.word_shares(texts), found[0], atol=1e-5) and np.allclose(model.predict(texts)[1], found[1])
    monkeypatch.setattr(language, "CHAIN", 1000)
    assert np.abs(model.word_shares(texts) - found[0]).max() < 0.02


def test_odd_rows(spark, odd_docs, no_docs):
    model = fit_languages(spark.createDataFrame([(1, "katomi rashi", "aa"), (2, None, "aa"), (3, "verein", None), (4, "", "bb")], "doc_id long, text string, lang string"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(odd_docs, model).collect()}
    assert found[1] == found[2] == found[3] == found[8] == ("und", 0) and found[5][0] == found[9][0] == "aa"
    assert identify_languages(no_docs, fit_languages(no_docs)).count() == 0
    assert {r.lang_pred for r in identify_languages(odd_docs, fit_languages(no_docs)).collect()} == {"und"}
