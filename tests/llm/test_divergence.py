import random
import re
from collections import Counter

import numpy as np
import pytest

from shopgrid.llm import divergence
from shopgrid.llm.divergence import Transducer, source_divergence


def expected(docs):
    """All values term by term, over dictionaries."""
    rows = []
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))) for lang, source, text in docs]
    for lang in {row[0] for row in texts}:
        own = [row for row in texts if row[0] == lang]
        kept = {t for t, n in Counter(t for _, _, terms in own for t in set(terms)).items() if n >= 3}
        counts = {None: Counter()}
        for _, source, terms in own:
            for group in (source, None):
                counts.setdefault(group, Counter()).update(t for t in terms if t in kept)
        shares = {g: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for g, c in counts.items()}
        f = lambda p, q: (p - q) ** 2 // q
        for source in counts.keys() - {None}:
            p = shares[source]
            pairs = [(other, sum(f(p[t], shares[other][t]) for t in kept)) for other in counts.keys() - {None, source}]
            terms = [(t, f(p[t], shares[None][t])) for t in kept if counts[source][t] and p[t] > shares[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda item: (-item[1], item[0].encode()))
                rows += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(found[:most], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcéß", k=rng.randint(1, 4))) for _ in range(400)] + ["The", "THE", "北京", "😀", "￮"]
    rows = [(rng.choice(["en", "e", None]), rng.choice(["a", "b", "é", None]), "1 ".join(rng.choices(words, k=rng.randint(0, 80)))) for _ in range(150)]
    return rows + [("en", "silent", None), ("rare", "a", "only once"), ("rare", "b", ""), ("fr", "a", "seul")]


@pytest.mark.parametrize("at_once", [100, 1_000_000])
def test_equals_a_count_by_hand(spark, docs, monkeypatch, at_once):
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", at_once)
    found = source_divergence(spark.createDataFrame(docs, "lang string, source string, text string"))
    assert sorted(map(tuple, found.collect())) == expected(docs)


def test_transducer_gives_places_and_shares_states():
    keys = sorted({(a + b + c).encode() for a in ("", "un", "re") for b in ("do", "tie", "é") for c in ("", "ing", "s")})
    built = Transducer(keys)
    words = [*keys, b"un", b"doin", b"undoings", b"x", b"DO"]
    raw = np.frombuffer(b"".join(words), dtype=np.uint8)
    lengths = np.array(list(map(len, words)))
    start = np.full(len(words), built.start)
    places = built.places(raw, np.cumsum(lengths) - lengths, lengths, start, np.zeros_like(start))
    assert places.tolist() == [*range(len(keys)), -1, -1, -1, -1, keys.index(b"do")]
    assert len(built.final) < sum(map(len, keys)) / 4


def test_odd_rows(odd_docs, no_docs):
    found = source_divergence(odd_docs).collect()
    assert {(r.lang, r.source, r.item) for r in found if r.part == "pair"} == {("", "", "site"), ("", "site", "")}
    assert source_divergence(no_docs).count() == 0
