import random

from conftest import sentence
from shopgrid.llm.boilerplate import remove_boilerplate

NOTICE = "All rights reserved by the owners of this site"


def test_only_lines_of_many_sites_go(spark):
    rng = random.Random(5)
    own = lambda: sentence(rng, 10)
    article = "\n".join(own() for _ in range(4))
    local = "A line that two sites share and no other one has"
    rows = [(i, f"{own()}\n{NOTICE}\n{own()}", f"site{i % 4}") for i in range(8)]
    rows += [(10 + i, f"{own()}\n  {local}", f"site{i % 2}") for i in range(6)]
    rows += [(20 + i, article, f"site{i}") for i in range(6)]  # copies of one article are not boilerplate
    rows += [(30, NOTICE, "site9"), (31, "short\nshort", "site8"), (32, "short", "site7"), (33, "short", "site6")]
    found = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    want = {i: "" if t == NOTICE else t.replace(f"\n{NOTICE}", "") for i, t, _ in rows}
    assert found == want


def test_very_common_lines_and_exact_counts_at_the_threshold(spark):
    rng = random.Random(6)
    rows = [(i, f"{sentence(rng, 8)}\n{NOTICE}" + f"\nThis line stands on {2 + i % 2} different sites only" * (i < 40), f"site{i % (2 + i % 2) if i < 40 else i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sites = {k: len({s for _, t, s in rows if f"on {k} diff" in t}) for k in (2, 3)}
    texts = [r.text for r in remove_boilerplate(docs).collect()]
    assert not any(NOTICE in t for t in texts)
    for k, n in sites.items():
        assert any(f"on {k} diff" in t for t in texts) == (n < 3)


def test_short_lines_count_too(spark):
    rng = random.Random(7)
    rows = [(i, f"{sentence(rng, 8)}\n\nShare\n{sentence(rng, 8)}", f"site{i % 4}") for i in range(12)]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in found.collect()} == {i: t.replace("\nShare", "") for i, t, _ in rows}


def test_copies_do_not_outvote_unlike_documents(spark):
    rng = random.Random(8)
    page = f"{sentence(rng, 10)}\n{NOTICE}\n{sentence(rng, 10)}"
    rows = [(i, f"{sentence(rng, 10)}\n{NOTICE}", f"site{i % 5}") for i in range(9)]
    rows += [(100 + i, page, f"site{i % 7}") for i in range(40)]
    lines = [sentence(rng, 12) for _ in range(20)]
    for i in range(40):  # copies with one edited word each share no boilerplate
        own = [*lines]
        own[i % 20] = own[i % 20].rsplit(" ", 1)[0] + f" edit{i}"
        rows.append((200 + i, "\n".join(own), f"site{i % 7}"))
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in found.collect()} == {i: t.replace(f"\n{NOTICE}", "") for i, t, _ in rows}


def test_blocks_of_boilerplate_go_whole(spark):
    rng, rows, want = random.Random(9), [], {}
    for group in range(12):
        block = [sentence(rng, 8) for _ in range(4)]
        for i in range(group * 10, group * 10 + 10):
            own = [sentence(rng, 8) for _ in range(3)]
            rows.append((i, "\n".join(own + block), f"site{i % 5}"))
            want[i] = "\n".join(own)
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_odd_rows(odd_docs, no_docs):
    found = remove_boilerplate(odd_docs)
    assert found.columns == odd_docs.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, odd_docs.collect()))
    assert remove_boilerplate(no_docs).count() == 0
