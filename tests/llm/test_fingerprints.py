import pyarrow as pa
from pyspark.sql import functions as F

from shopgrid.llm.fingerprints import compare_versions, combined, likeness, text_fingerprints

TEXT = "The first paragraph of three.\nAnother one, which is longer than the first.\nThe last one."


def prints(*texts):
    return text_fingerprints(pa.array(texts, pa.string()))


def test_order_does_not_matter_but_counts_do():
    first, *rest = TEXT.split("\n")
    a, b, twice = prints(TEXT, "\n".join([*rest, first]), TEXT + "\n" + first).to_pylist()
    assert a == b != twice


def test_paragraphs_can_be_inserted_and_deleted():
    first, rest = TEXT.split("\n", 1)
    whole, own, more, none = (prints(t) for t in (TEXT, first, rest, None))
    assert combined(own, more) == whole
    assert combined(whole, more, -1) == own
    assert combined(combined(own, whole, -1), more) == none == prints("")


def test_likeness_follows_shared_wording():
    words = [f"w{i}" for i in range(600)]
    text = lambda own: "\n".join(" ".join(own[i:i + 20]) for i in range(0, len(own), 20))
    base, edited, other = text(words), text(words[:400] + [w + "x" for w in words[400:]]), text([w + "y" for w in words])
    same, near, far = likeness(prints(base, base, base), prints(base, edited, other)).to_pylist()
    assert same == 1 and 0.5 < near < 0.85 and 0 <= far < 0.25


def test_odd_rows(odd_docs, no_docs):
    versions = odd_docs.withColumn("edited_text", F.reverse("text")).withColumn("next_text", F.col("text"))
    found = compare_versions(versions).collect()
    assert len(found) == 12 and all(r.near_next == 1 and 0 <= r.near_edited <= 1 for r in found)
    assert {r.n_chars for r in found if r.doc_id in (1, 2)} == {0}
    assert len({r.fingerprint for r in found if r.doc_id in (6, 7)}) == 1
    assert compare_versions(no_docs.withColumn("edited_text", F.col("text")).withColumn("next_text", F.col("text"))).count() == 0
