"""Importance resampling: draw the documents whose wording is closest to a target set.

Every run of one or two words is a feature, hashed into a fixed number of
buckets. A bucket gains weight by how much more often the target texts use it
than the corpus does. A document's weight is the mean gain of its features;
Gumbel noise from its id turns the highest scores into a weighted draw without
replacement, which is the same on every run.

The texts of a batch are joined with a separator, so that one pass of a pattern
finds all words; the documents' offsets then tell which two-word runs would
cross from one document into the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgrid.llm.tables import prepare, saved
from shopgrid.llm.words import text_slices

BUCKETS = 10_000
#: A document needs this many words to be drawn; this share of such documents is drawn.
LEAST_WORDS, PERCENT = 20, 25
SEED = 7

#: Words in UTF-8: digits, lower-case ASCII letters and all characters beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words that are handled at a time, so that a very long text needs little memory.
_WORDS_AT_ONCE = 200_000


def word_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the texts' words: each word's text number, its own bucket, and the bucket of it with the word before.

    The last is -1 for the first word of a text.
    """
    parts = [(text or b"").lower() for text in texts.cast(pa.binary()).to_pylist()]
    begins = np.cumsum([0, *(len(part) + 1 for part in parts)])
    found = _WORD.finditer(b"\n".join(parts))
    last, last_owner = b"", -1
    while part := list(islice(found, _WORDS_AT_ONCE)):
        words = [match[0] for match in part]
        owner = np.searchsorted(begins, [match.start() for match in part], side="right") - 1
        first = map(crc32, [last, *words[:-1]])
        pairs = np.fromiter(map(crc32, words, map(crc32, repeat(b" "), first)), np.int64, len(words)) % BUCKETS
        pairs[owner != np.concatenate(([last_owner], owner[:-1]))] = -1
        yield owner, np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS, pairs
        last, last_owner = words[-1], owner[-1]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for part in text_slices(batch):
            for _, words, pairs in word_runs(part.column("text")):
                counts += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs[pairs >= 0], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.select("text").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target to that in the corpus, floored."""
    share = (target + 1.0) * (float(corpus.sum()) + BUCKETS) / ((corpus + 1.0) * (float(target.sum()) + BUCKETS))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the floored mean gain of a document's features, 0 without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, features, total = (np.zeros(part.num_rows, dtype=np.int64) for _ in range(3))
                for owner, single, pair in word_runs(part.column("text")):
                    both = pair >= 0
                    words += np.bincount(owner, minlength=part.num_rows)
                    features += np.bincount(owner[both], minlength=part.num_rows)
                    np.add.at(total, owner, gains[single] + np.where(both, gains[pair], 0))
                features += words
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_words": words, "n_features": features, "weight": total // np.maximum(features, 1)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noisy_score(seed: int) -> F.Column:
    """The weight plus Gumbel noise, in thousandths, from a hash of seed and doc_id; a null id counts as an empty one."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))


def ranked(scored: DataFrame, drawn: int) -> DataFrame:
    """Adds rank to the highest scores: 1, 2, 3 ... up to ``drawn``, ties to smaller ids, null for all other rows.

    Rows are counted by score first, so that only rows with equal scores are
    ordered in one task. The noise leaves at most about one row in 2,700 with
    the same score, however alike the documents are. There are some ten
    thousand different scores, whose running sum is one small task.
    """
    able = F.col("n_words") >= LEAST_WORDS
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.where(able).groupBy("score").count().select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("before"))
    placed = scored.join(F.broadcast(levels), "score", "left").withColumn("before", F.when(able, F.col("before")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features"))
    high = placed.where(F.col("before") < drawn).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.where(F.coalesce(F.col("before") >= drawn, F.lit(True))).withColumn("rank", F.lit(None).cast("long"))
    return high.unionByName(rest).drop("before")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of docs; rank is null for those not drawn.

    Only doc_id and text are read. A null or empty text has no features and
    weight 0. Repeated ids are ranked as rows of their own. An empty table
    gives an empty result, and an empty target leaves all wordings equal but
    for how often the corpus has them.
    """
    prepare(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = saved(weigh_documents(docs, gains).withColumn("score", noisy_score(seed)), "scores")
    drawn = percent * scored.where(F.col("n_words") >= LEAST_WORDS).count() // 100
    return ranked(scored, drawn).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those worded like the benchmark's texts first."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
