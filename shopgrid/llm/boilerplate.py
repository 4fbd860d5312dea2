"""Removal of boilerplate lines that spread over many sites.

A line is boilerplate when documents of enough distinct sites have it and enough
of these documents are unlike each other. Sites are counted by HyperLogLog
sketches, one per line, which merge by aggregation; lines whose estimates lie
near the threshold get exact distinct counts. Documents are told apart by their
whole wording, so neither the number of copies nor other boilerplate beside a
line matters. Lines that only copies of one document share stay: whole copies
are for the near-duplicate join to find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.tables import saved

#: Distinct sites, and documents unlike each other, from which a line is boilerplate.
SITES = 3
#: Words in a shingle, and the Jaccard similarity of copies: two texts that are each 0.8 like a third are at least 0.6 alike.
WIDTH, ALIKE = 5, 0.6
#: Shingles that stand for a text, those with the smallest hashes; texts with no more are compared exactly.
SHINGLES = 128
#: Size of the site sketches as a power of two, and a margin of three standard errors around the threshold.
SKETCH_POWER, MARGIN = 12, 0.05


def _line_keys(text: str) -> Column:
    lines = F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: line != "")
    return F.transform(lines, lambda line: F.xxhash64(line))


def _wording(text: str) -> Column:
    """The smallest hashes of a text's word shingles."""
    words = F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    shingles = lambda own: F.slice(F.transform(own, lambda w, i: F.xxhash64(w, *[F.get(own, i + k) for k in range(1, WIDTH)])),
                                   1, F.greatest(F.size(own) - (WIDTH - 1), F.lit(1)))
    # the array around the words has them computed once, not for every shingle
    return F.slice(F.array_sort(F.array_distinct(F.flatten(F.transform(F.array(words), shingles)))), 1, SHINGLES)


def _likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two texts, estimated from the smallest hashes of both together."""
    both = F.slice(F.array_sort(F.array_union(a, b)), 1, SHINGLES)
    return F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both)


def line_table(docs: DataFrame) -> DataFrame:
    """Each document's distinct lines by hash, with its site."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("source", F.lit("")).alias("site"),
                       F.explode(F.array_distinct(_line_keys("text"))).alias("line"))


def spread_lines(lines: DataFrame) -> DataFrame:
    """The hashes of the lines of a :func:`line_table` that stand on enough sites."""
    frequent = lines.groupBy("line").count().where(F.col("count") >= SITES).select("line")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_POWER)))
    spread = saved(lines.join(frequent, "line").groupBy("line").agg(sites.alias("sites")), "spread")
    sure, possible = (F.col("sites") >= SITES * (1 + m) for m in (MARGIN, -MARGIN))
    near = lines.join(spread.where(possible & ~sure).select("line"), "line").select("line", "site").distinct()
    exact = near.groupBy("line").count().where(F.col("count") >= SITES)
    return spread.where(sure).select("line").union(exact.select("line"))


def boilerplate_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The hashes of the boilerplate lines of the documents' :func:`line_table`.

    One text of each line is taken and all texts like it are set aside, again and
    again. A line that still has a text left stands in enough unlike documents.
    """
    rest = saved(lines.join(saved(spread_lines(lines), "spread"), "line").select("line", "text_key").distinct(), "texts")
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(rest.select("text_key").distinct(), "text_key", "left_semi")
    wording = saved(texts.select("text_key", _wording("text").alias("wording")).distinct(), "wording")
    for _ in range(SITES - 1):
        first = rest.groupBy("line").agg(F.min("text_key").alias("text_key")).join(wording, "text_key")
        rest = saved(rest.join(wording, "text_key").join(first.select("line", F.col("wording").alias("first")), "line")
                     .where(_likeness("wording", "first") < ALIKE).select("line", "text_key"), "texts")
    return rest.select("line").distinct()


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """Take the boilerplate lines out of every document.

    ``docs`` needs doc_id, text and source; it may have other columns, but none
    that begins with two underscores. All rows and columns stay; a text without
    boilerplate stays as it is, and null texts stay null. A document with
    nothing but boilerplate gets an empty text. Documents without source count
    as one site. Repeated rows are treated alike.
    """
    lines = saved(line_table(docs), "lines")
    drops = (lines.join(saved(boilerplate_lines(docs, lines), "boilerplate"), "line")
             .groupBy(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key")).agg(F.collect_set("line").alias("__drops")))
    keep = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("__drops", F.xxhash64(F.trim(line))))
    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["__doc"]) & (F.xxhash64(docs["text"]) == drops["__key"]), "left")
    text = F.when(F.col("__drops").isNull(), F.col("text")).otherwise(F.array_join(keep, "\n"))
    return joined.select(*[text.alias("text") if c == "text" else joined[c] for c in docs.columns])


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that are boilerplate across sites."""
    return remove_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet"))
