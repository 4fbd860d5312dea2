import os
import random

import numpy as np
import pyarrow as pa
import pytest
from conftest import sentence
from pyspark.sql import Row
from shopgrid.llm import decontamination
from shopgrid.llm.decontamination import PARTS, LatentItems, _fit_space, _item_blocks, common_words, contaminated, text_words, without_contaminated, word_rarity


def test_items_are_found_verbatim_and_reworded(spark):
    rng, vocabulary = random.Random(11), sentence(random.Random(12), 3000).split()
    words = lambda n: rng.choices(vocabulary, k=n)
    items = [words(rng.randint(15, 60)) for _ in range(30)]
    docs, want = [], set()
    for i in range(400):
        own = words(rng.randint(50, 400))
        if i % 10 < 2:
            item = list(items[i % 30])
            if i % 10:  # every sixth word changed
                item[::6] = words(len(item[::6]))
            at = rng.randrange(len(own))
            own[at:at] = item
            want.add((i, i % 30))
        docs.append((i, " ".join(own).upper() if i % 3 == 0 else ", ".join(own)))
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(frame, benchmark).collect()} == want
    assert {r.doc_id for r in without_contaminated(frame, benchmark).collect()} == set(range(400)) - {i for i, _ in want}


def test_long_items_are_found_whole(spark):
    rng, vocabulary = random.Random(14), sentence(random.Random(15), 3000).split()
    words = lambda n: rng.choices(vocabulary, k=n)
    items = [words(n) for n in (170, 300, 900)]
    docs = [words(300) for _ in range(60)]
    for k, item in enumerate(items):
        reworded = list(item)
        reworded[::6] = words(len(reworded[::6]))
        docs[3 * k][100:100], docs[3 * k + 1][200:200] = item, reworded
        docs[3 * k + 2][50:50] = item[:len(item) // 4]  # a short quotation is not the item
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(frame, benchmark).collect()} == {(3 * k + i, k) for k in range(3) for i in range(2)}


def test_recall_against_comparing_all_passages(spark, sf01):
    """Real documents with reworded benchmark items: few of those that all passages together hold are missed."""
    rng = random.Random(16)
    items = [r.text for r in spark.read.parquet(os.path.join(sf01, "benchmark.parquet")).orderBy("item_id").collect()]
    docs = [r.text or "" for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).orderBy("doc_id").limit(300).collect()]
    for i in range(0, 300, 2):
        item, own = rng.choice(items).split(), docs[i].split(" ")
        for k in rng.sample(range(len(item)), int(rng.choice((0.1, 0.2, 0.3)) * len(item))):
            item[k] = rng.choice(own) or "word"
        at = rng.randrange(len(own))
        docs[i] = " ".join(own[:at] + item + own[at:])
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    model = LatentItems(list(range(len(items))), items, ["" for _ in items], word_rarity(frame))
    model.place(_fit_space(model, frame))
    words = text_words(pa.array(docs))
    found, full = ({(text, item) for text, item, _, _ in model.matches(*words, cosine)} for cosine in (decontamination.COSINE, -2.0))
    assert found <= full and len(full) >= 100
    assert len(found) >= 0.97 * len(full)


def test_sums_in_place_equal_sorted_ones():
    rng = np.random.default_rng(20)
    keys, values = rng.integers(0, 500, 3000) * 7, rng.integers(1, 9, 3000).astype(float)
    small, large = (decontamination._summed(keys, values, size) for size in (3500, decontamination.ENTRIES + 1))
    assert all((a == b).all() for a, b in zip(small, large)) and large[1].sum() == values.sum()


def test_word_matrix_holds_all_documents(spark):
    rng = random.Random(19)
    docs = [sentence(rng, rng.randint(0, 150)) for _ in range(2500)]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    items = LatentItems([0, 1], [sentence(rng, 40), docs[-1]], ["", ""], word_rarity(frame))
    passages = []
    for text in docs:
        words = text_words(pa.array([text]))[0]
        for start in range(0, len(words), 64):
            own = words[start:start + 64]
            row, (place, spot) = np.zeros(len(items.vocabulary)), items.known(own)
            np.add.at(row, spot, items.weight[spot])
            passages.append(row / np.sqrt((items.rarity[(own % decontamination.BUCKETS).astype(int)].astype(float) ** 2).sum()))
    found = np.zeros((len(items.vocabulary),) * 2)
    for row in decontamination._word_pairs(frame, [items]).collect():
        if row.word < 0:
            assert row["values"][0] == len(passages)
        else:
            np.add.at(found[row.word], row.others, row["values"])
    assert np.allclose(found, np.array(passages).T @ np.array(passages))


def test_words_are_paired_some_passages_at_a_time(monkeypatch):
    rng = random.Random(21)
    texts = [sentence(rng, 300) for _ in range(20)]
    words, before = text_words(pa.array(texts))
    items = LatentItems(list(range(20)), [" ".join(text.split()[::10]) for text in texts], [""] * 20, np.ones(decontamination.BUCKETS, dtype=np.float32))
    whole, = items.pairs(words, before)
    monkeypatch.setattr(decontamination, "WORDS_PAIRED", 10)
    parts = list(items.pairs(words, before))
    assert len(parts) > 5 and max(len(keys) for keys, _ in parts) < len(whole[0]) / 4
    size = len(items.vocabulary) ** 2
    (keys, sums), (same, equal) = next(decontamination._sums(iter([whole]), size)), next(decontamination._sums(iter(parts), size))
    assert (keys == same).all() and np.allclose(sums, equal)


def test_words_of_all_scripts():
    """Made up for the test: characters of scripts without spaces are words, and so are numbers."""
    def words(text):
        own, before = text_words(pa.array(["x", text, None, "y"]))
        return own[before[1]:before[2]].tolist()
    assert words("今天 天气很好。") == words("今\n天，天气很好")[:2] + words("天气很好")
    assert len(words("今天天气")) == 4 and len(words("abc今天def 𠀀𠀁12")) == 7
    assert len(words("สวัสดี")) == 6 and len(words("안녕 세상")) == 2 and len(words("“don’t” — 7.5")) == 4
    assert words("12 apples") != words("13 apples") and words("ÉTÉ") == words("été")


def test_items_in_running_chinese_text_and_numbers(spark):
    """Made up for the test: random characters and sums."""
    rng = random.Random(17)
    text = lambda n: "".join(chr(0x4E00 + int(3000 * rng.random() ** 2)) for _ in range(n))
    items = [text(40) for _ in range(5)] + ["What is 417 plus 3328? It is 3745.", "What is 902 plus 1176? It is 2078."]
    docs = [text(300) for _ in range(40)] + [" what is it ".join(sentence(rng, 10) for _ in range(20)) for _ in range(40)]
    docs[3], docs[50] = docs[3][:99] + items[1] + docs[3][99:], f"{docs[50]} {items[5]} {docs[51]}"
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = contaminated(frame, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3, 1), (50, 5)}


@pytest.mark.parametrize("spaces", [1, 3])
def test_many_items_share_a_pass(spark, monkeypatch, spaces):
    monkeypatch.setattr(decontamination, "PARTS", 10)
    monkeypatch.setattr(decontamination, "SPACES", spaces)
    rng = random.Random(18)
    items = [sentence(rng, 30) for _ in range(45)]
    docs = [f"{sentence(rng, 80)} {items[i]} {sentence(rng, 80)}" if i < 45 else sentence(rng, 200) for i in range(90)]
    found = contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(45)]


def test_every_item_is_in_one_block():
    rows = [Row(item_id=k, text="word " * (20_000 if k == 7 else 70 if k % 3 else 9)) for k in range(3 * PARTS)]
    assert [row for block in _item_blocks(iter(rows)) for row in block] == rows


def test_longest_common_subsequence():
    rng = random.Random(13)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 20))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_words(a, b) == best[-1][-1]


def test_odd_rows(spark, odd_docs, no_docs):
    item = "item_id long, text string, doc_id long"
    plain = odd_docs.where("doc_id = 6").first().text
    benchmark = spark.createDataFrame([(1, plain, None), (1, plain, None), (2, None, None), (3, "", None), (4, "¿? 1", None), (None, plain, None)], item)
    assert {(r.doc_id, r.item_id) for r in contaminated(odd_docs, benchmark).collect()} == {(d, i) for d in (6, 7, None) for i in (1, None)}
    kept = without_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == 9
    assert without_contaminated(odd_docs, benchmark.limit(0)).count() == 12
    assert without_contaminated(no_docs, benchmark).count() == 0
