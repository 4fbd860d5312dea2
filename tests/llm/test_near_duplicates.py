import random

from conftest import sentence
from shopgrid.llm import jaccard_join
from shopgrid.llm.jaccard_join import near_duplicate_groups, without_near_duplicates


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_linked(texts):
    """Brute force: compare all pairs and follow the links."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def edited_texts():
    rng, texts = random.Random(2), {}
    for base in range(25):
        words = sentence(rng, rng.choice((3, 5, 30, 120, 400))).split()
        for copy in range(rng.choice((1, 2, 6, 12))):
            if copy and len(words) > 20:  # steps of one edit make chains whose ends are not alike
                words = [*words]
                words[rng.randrange(len(words))] = f"edit{copy}"
            texts[len(texts) + 1] = " ".join(words)
    return texts


def test_groups_match_brute_force(spark, monkeypatch):
    texts = edited_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = smallest_linked(texts)
    assert len(set(want.values())) < len(want)
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (r, len(shingles(texts[i]))) for i, r in want.items()}
    # small tiles cut the same groups by size band and into pairs of blocks
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 3)
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 500)
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == want
    kept = {r.doc_id for r in without_near_duplicates(docs).collect()}
    assert kept == set(want.values())


def test_unrelated_texts_stay_without_ids_and_under_one_id(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 30) for _ in range(12)]
    rows = [(None if i < 6 else 7, t) for i, t in enumerate(texts)] + [(None, texts[0]), (8, texts[1])]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.doc_id for r in kept if r.text == texts[1]} == {8}


def test_odd_rows(odd_docs, no_docs):
    found = [(r.doc_id, r.n_shingles > 0, r.component_id) for r in near_duplicate_groups(odd_docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, False, 1), (2, False, 2), (3, False, 3), (4, True, 4), (5, True, 5), (5, True, 5), (6, True, 6), (7, True, 6),
        (None, True, 6), (None, False, None), (8, True, 8), (9, True, 9)], key=str)
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 2, 3, 4, 5, 6, 8, 9, None], key=str)
    assert near_duplicate_groups(no_docs).count() == without_near_duplicates(no_docs).count() == 0
