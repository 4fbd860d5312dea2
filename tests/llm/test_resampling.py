import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from shopgrid.llm.resampling import resample


def expected(docs, target):
    """All figures by hand, document by document."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return words, [crc32(f.encode()) % 10000 for f in words + [" ".join(pair) for pair in zip(words, words[1:])]]

    s, t = (Counter(b for _, text in rows for b in features(text)[1]) for rows in (docs, target))
    size, goal = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (size + 10000) / ((s[b] + 1) * (goal + 10000))))
    rows, able = {}, []
    for key, text in docs:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        able += [key] * (len(words) >= 20)
    for rank, key in enumerate(sorted(able, key=lambda k: (-rows[k][3], k))[:25 * len(able) // 100], 1):
        rows[key][4] = rank
    return sorted(map(tuple, rows.values()))


def test_equals_a_count_by_hand(spark):
    rng = random.Random(4)
    words = ["the", "The", "ÉTÉ", "été", "a1", "x", "straße", "北京", "end", "Ünder"]
    docs = [(i, rng.choice([" ", ", ", "\n", "'"]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)] + [(300, None), (301, ""), (302, "?!")]
    target = [(i, " ".join(rng.choices(words[:4], k=30))) for i in range(5)]
    found = resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected(docs, target)


def test_odd_rows(odd_docs, no_docs):
    found = resample(odd_docs, no_docs).collect()
    assert len(found) == 12 and sorted(r.rank for r in found if r.rank) == [1]
    assert {(r.n_features, r.weight) for r in found if r.doc_id in (1, 2, 3)} == {(0, 0)}
    assert resample(no_docs, odd_docs).count() == 0


def test_long_texts_are_read_in_parts(monkeypatch, spark):
    from shopgrid.llm import resampling

    import pyarrow as pa

    texts = pa.array(["one two three", None, "four", "five six seven eight"])
    whole = [column.tolist() for column in next(resampling.word_runs(texts))]
    monkeypatch.setattr(resampling, "_WORDS_AT_ONCE", 3)
    assert [sum((part[k].tolist() for part in resampling.word_runs(texts)), []) for k in range(3)] == whole
    assert [k for k, pair in enumerate(whole[2]) if pair < 0] == [0, 3, 4]
