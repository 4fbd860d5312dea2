import random

import numpy as np
from conftest import sentence
from tokenizers import Tokenizer

from shopgrid.llm import packing
from shopgrid.llm.packing import best_fit, pack, packed_documents, packed_sequences, tokenizer_file


def test_sequences_hold_the_tokens_of_their_documents(spark):
    rng, model = random.Random(3), Tokenizer.from_file(tokenizer_file())
    texts = {i: sentence(rng, rng.choice((0, 5, 60, 900))) + "\n\n  Ünïcode <|endoftext|> it's\t42" * (i % 2) for i in range(60)}
    found = packed_sequences(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), tokenizer_file(), capacity=512).collect()
    want = {i: [*model.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    assert all(r.length == len(r.ids) // 4 <= 512 for r in found)
    pieces = sorted(tuple(ids[a:a + 512]) for ids in want.values() for a in range(0, len(ids), 512))
    got = []
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        ends = [k + 1 for k, x in enumerate(ids) if x == 1] or [len(ids)]
        got += [tuple(ids[a:b]) for a, b in zip([0, *ends], [*ends, len(ids)]) if b > a]
    assert sorted(got) == pieces
    assert len(found) <= 1.05 * sum(map(len, want.values())) / 512 + 1


def test_rounds_keep_every_piece_and_leave_no_gap(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 40)
    rng = random.Random(4)
    lengths = [(i, rng.randint(1, 100)) for i in range(1000)]
    found = pack(spark.createDataFrame(lengths, "doc_id long, length long"), capacity=100).collect()
    assert sorted((r.doc_id, r.length) for r in found) == lengths
    bins = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    alone = 1 + max(own for own, _ in best_fit(sorted((n for _, n in lengths), reverse=True), 100))
    assert max(bins.values()) <= 100 and len(bins) <= 1.05 * alone


def test_rounds_go_on_until_nothing_fits(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 20)
    # few short pieces among many long ones: hardly any sequence merges in a round, but all that fit must
    lengths = [60] * 400 + [45] * 7 + [38] * 3
    found = pack(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long"), capacity=100).collect()
    fills = {}
    for r in found:
        fills[r.sequence_id] = fills.get(r.sequence_id, 0) + r.length
    assert len(found) == 410 and max(fills.values()) <= 100
    least = sorted(fills.values())[:2]
    assert sum(least) > 100


def test_odd_rows(odd_docs, no_docs):
    found = packed_documents(odd_docs, tokenizer_file()).collect()
    lengths = {}
    for r in found:
        lengths.setdefault(r.doc_id, []).append(r.length)
    assert lengths[1] == lengths[2] == lengths[3] == [1]
    assert len(lengths[None]) == 2 and len(lengths[5]) > 2 and len(lengths[5]) % 2 == 0
    assert packed_documents(no_docs, tokenizer_file()).count() == packed_sequences(no_docs, tokenizer_file()).count() == 0
