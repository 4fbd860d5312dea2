import random

import pytest

from shopgrid.llm import tables
from shopgrid.llm.tables import connected_components


def smallest_reached(edges):
    root = {}
    for a, b in edges:
        low, high = sorted((root.setdefault(a, a), root.setdefault(b, b)))
        root = {node: low if r == high else r for node, r in root.items()}
    return root


@pytest.mark.parametrize("kind, node", [("long", int), ("binary", lambda i: bytes([i % 256, i // 256]))])
@pytest.mark.parametrize("at_once", [1_000_000, 3])
def test_components_match_a_plain_search(spark, monkeypatch, kind, node, at_once):
    monkeypatch.setattr(tables, "FOREST_EDGES", at_once)
    rng = random.Random(3)
    edges = [(node(rng.randrange(300)), node(rng.randrange(300))) for _ in range(180)] + [(node(i), node(i + 1)) for i in range(400, 460)]
    edges = [(a, b) for a, b in edges if a != b]
    found = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}").repartition(7)).collect()
    assert len(found) == len({r.node for r in found})
    assert {bytes(r.node) if kind == "binary" else r.node: bytes(r.root) if kind == "binary" else r.root for r in found} == smallest_reached(edges)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(tables, "saved", lambda df, label, write=tables.saved: written.append(label) or write(df, label))
    chain = spark.range(3000).selectExpr("id + 1 as a", "id as b").coalesce(1)
    assert {r.root for r in connected_components(chain).collect()} == {0}
    assert len(written) <= 4
