"""Audit of how the wording of each source differs from its language and from the other sources.

Every language has a vocabulary: the terms in several of its documents. All
vocabularies together are kept as a minimal acyclic transducer, built from the
sorted terms: terms share their beginnings and endings, and the outputs along a
term's path add up to its place in the sorted order. Texts are streamed through
it to count the terms, which are then known by their places alone; places also
break ties in reports, as they follow the terms' order.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgrid.llm.tables import prepare, saved
from shopgrid.llm.words import LOWER, NOT_LETTERS, text_bytes, text_slices, word_spans

#: A term belongs to a language's vocabulary if this many of its documents have it.
LEAST_DOCUMENTS = 3
#: Reports list this many terms of a source.
TOP_TERMS = 200
#: Terms in one transducer. A larger vocabulary is cut into several, each with its own pass over the documents of its languages.
TERMS_AT_ONCE = 2_000_000
#: Counts that a task gathers before it hands them on.
HELD = 1_000_000
#: Sources are compared over blocks of this many terms, and over at most this many shares at a time.
BLOCK_TERMS, BLOCK_SHARES = 4096, 1 << 22

_TERM = re.compile(rb"[a-z\x80-\xff]+")


class Transducer:
    """Minimal acyclic automaton of sorted distinct keys that gives each key's place among them."""

    def __init__(self, keys: Iterable[bytes]):
        known: dict[tuple, int] = {}
        path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
        before = b""

        def close(depth: int) -> None:
            """Finish the states below depth; equal ones become one."""
            while len(path) > depth + 1:
                (final,), arcs = path.pop()
                state = known.setdefault((final, *arcs), len(known))
                path[-1][1].append((before[len(path) - 1], state))

        for key in keys:
            common = 0
            while common < len(before) and common < len(key) and before[common] == key[common]:
                common += 1
            close(common)
            path.extend(([False], []) for _ in range(len(key) - common))
            path[-1][0][0] = True
            before = key
        close(0)
        (final,), arcs = path[0]
        self.start = known.setdefault((final, *arcs), len(known))
        codes, targets, outputs, sizes = [], [], [], []
        for state, (final, *arcs) in enumerate(known):
            size = int(final)
            for label, target in arcs:
                codes.append(state << 8 | label)
                targets.append(target)
                outputs.append(size)
                size += sizes[target]
            sizes.append(size)
        self.codes, self.targets, self.outputs = (np.array(column, dtype=np.int64) for column in (codes, targets, outputs))
        self.final = np.fromiter((final for final, *_ in known), dtype=bool, count=len(known))

    def step(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Follow one arc from each state: whether there is one, where it leads, and its output."""
        if not len(self.codes):
            return np.zeros(len(states), dtype=bool), states, states
        code = states << 8 | labels
        slot = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return self.codes[slot] == code, self.targets[slot], self.outputs[slot]

    def enter(self, prefix: bytes) -> tuple[int, int]:
        """State and sum of outputs after a prefix; the state is -1 if no key has it."""
        state, place = self.start, 0
        for label in prefix:
            found, target, output = self.step(np.array([state]), np.array([label]))
            if not found[0]:
                return -1, 0
            state, place = int(target[0]), place + int(output[0])
        return state, place

    def places(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Places of many spans of bytes, read in lower case, each continued from its own state and sum; -1 if it is no key."""
        found = np.full(len(starts), -1, dtype=np.int64)
        open_ = np.flatnonzero(states >= 0)
        at, left, states, sums = starts[open_], lengths[open_], states[open_], sums[open_]
        while len(open_):
            known, states, output = self.step(states, LOWER[raw[at]].astype(np.int64))
            sums, left = sums + output, left - 1
            ends = known & (left == 0) & self.final[states]
            found[open_[ends]] = sums[ends]
            on = known & (left > 0)
            open_, at, left, states, sums = open_[on], at[on] + 1, left[on], states[on], sums[on]
        return found


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, docs): in how many of the documents read together a term occurs."""
    counts: dict[str, Counter] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, terms in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64())],
                names=["lang", "term", "docs"])
        counts.clear()

    for batch in batches:
        for part in text_slices(batch):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.binary())):
                counts.setdefault(lang, Counter()).update(set(_TERM.findall((text.as_py() or b"").lower())))
            if sum(map(len, counts.values())) > HELD:
                yield from flush()
    yield from flush()


def vocabulary(docs: DataFrame) -> DataFrame:
    """(place, lang, term) of the terms in enough documents of their language, numbered from 0 in order."""
    counts = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS)
    key = F.concat("lang", F.lit("\0"), "term")
    ranged = saved(kept.select("lang", "term", key.alias("key")).repartitionByRange("key").withColumn("part", F.spark_partition_id()), "terms")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return saved(ranged.join(F.broadcast(offsets), "part").select((F.col("offset") + own - 1).alias("place"), "lang", "term"), "vocabulary")


def _count_with(transducer: Broadcast, first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts the transducer's terms in texts, by language, source and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = transducer.value
        groups: dict[tuple[str, str], int] = {}
        entries: list[tuple[int, int]] = []
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def flush() -> pa.RecordBatch:
            names = list(groups)
            langs, sources = (pa.array([name[k] for name in names], pa.string()).take(pa.array(keys // TERMS_AT_ONCE)) for k in (0, 1))
            return pa.RecordBatch.from_arrays([langs, sources, pa.array(keys % TERMS_AT_ONCE + first), pa.array(counts)], names=["lang", "source", "place", "n"])

        for batch in batches:
            for part in text_slices(batch):
                raw, at = text_bytes(part.column("text"))
                starts, lengths, before = word_spans(raw, at, NOT_LETTERS)
                group = np.array([groups.setdefault(pair, len(groups)) for pair in zip(part.column("lang").to_pylist(), part.column("source").to_pylist())])
                entries += [terms.enter(lang.encode() + b"\0") for lang, _ in list(groups)[len(entries):]]
                state, place = np.array(entries).T
                owner = np.repeat(group, np.diff(before))
                places = terms.places(raw, starts, lengths, state[owner], place[owner])
                known = places >= 0
                found, n = np.unique(owner[known] * TERMS_AT_ONCE + places[known], return_counts=True)
                keys, to = np.unique(np.concatenate((keys, found)), return_inverse=True)
                counts = np.bincount(to, np.concatenate((counts, n)), len(keys)).astype(np.int64)
                if len(keys) > HELD:
                    yield flush()
                    keys, counts = keys[:0], counts[:0]
        if len(keys):
            yield flush()

    return run


def _built(keys: pd.DataFrame) -> pd.DataFrame:
    keys = keys.sort_values("place")
    return pd.DataFrame({"built": [pickle.dumps(Transducer((lang + "\0" + term).encode() for lang, term in zip(keys.lang, keys.term)))]})


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, place, n): how often each source of a language uses each term of its vocabulary."""
    spark = docs.sparkSession
    count = terms.count()
    total = None
    for first in range(0, max(count, 1), TERMS_AT_ONCE):
        own = terms.where((F.col("place") >= first) & (F.col("place") < first + TERMS_AT_ONCE))
        built = own.groupBy(F.lit(first).alias("first")).applyInPandas(_built, "built binary").first()
        shared = spark.sparkContext.broadcast(pickle.loads(built.built) if built else Transducer([]))
        read = docs.join(F.broadcast(own.select("lang").distinct()), "lang", "left_semi") if count > TERMS_AT_ONCE else docs
        counted = read.select("lang", "source", "text").mapInArrow(_count_with(shared, first), "lang string, source string, place long, n long")
        part = saved(counted.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "counts")
        total = part if total is None else total.union(part)
        shared.unpersist()
    return total


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Smoothed shares in billionths, at least 1. The division goes three digits at a time, so that large counts stay exact."""
    rest, share = counts + 1, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def _compared(rows: pa.Table) -> pa.Table:
    """Part ``pair``: sums over a block's terms for all pairs of sources. Part ``term``: each source's most typical terms of the block.

    Rows with place -1 name all sources of the language with the number of
    terms in their texts, and the size of the vocabulary.
    """
    whole = rows.filter(pc.less(rows["place"], 0))
    held = rows.filter(pc.greater_equal(rows["place"], 0))
    names = whole["source"].combine_chunks()
    totals, size = whole["n"].to_numpy(), whole["size"][0].as_py()
    row, (places, column) = pc.index_in(held["source"], names).to_numpy(), np.unique(held["place"].to_numpy(), return_inverse=True)
    table = np.zeros((len(names), len(places)), dtype=np.int64)
    table[row, column] = held["n"].to_numpy()
    common = shares(table.sum(axis=0), np.int64(totals.sum() + size))
    used = table > 0
    table = shares(table, (totals + size)[:, None])
    pairs = np.zeros((len(names), len(names)), dtype=np.int64)
    width = max(1, BLOCK_SHARES // len(names))
    for at in range(0, len(places), width):
        part = table[:, at:at + width]
        pairs += np.stack([((own - part) ** 2 // part).sum(axis=1) for own in part])
    value = np.where(used & (table > common), (table - common) ** 2 // common, -1)
    best = np.argsort(-value, axis=1, kind="stable")[:, :TOP_TERMS]
    source, value = np.repeat(np.arange(len(names)), best.shape[1]), np.take_along_axis(value, best, axis=1).ravel()
    top, every = value >= 0, np.arange(len(names))
    source = np.concatenate((np.repeat(every, len(names)), source[top]))
    item = pa.concat_arrays([names.take(pa.array(np.tile(every, len(names)))), pa.nulls(int(top.sum()), pa.string())])
    place = np.concatenate((np.full(pairs.size, -1), places[best.ravel()[top]]))
    return pa.table({"lang": pa.repeat(rows["lang"][0], len(source)), "source": names.take(pa.array(source)), "item": item, "place": place, "value": np.concatenate((pairs.ravel(), value[top]))})


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source of docs.

    Part ``pair`` compares a source with each other one of its language: the sum
    over the vocabulary of (p - q)^2 / q, with p and q the terms' shares in both,
    in billionths and floored by term. Part ``term`` lists the terms that a
    source uses more than its language does, by the same measure.

    Nulls in text, lang and source are read as empty strings, and repeated rows
    count as documents of their own. A source without terms is compared all the
    same; in a language without a vocabulary all values are 0. An empty table
    gives an empty result.
    """
    prepare(docs.sparkSession)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = vocabulary(docs)
    counts = term_counts(docs, terms)
    sizes = terms.groupBy("lang").agg(F.count("*").alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = saved(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")), "groups")
    block = F.floor(F.col("place") / BLOCK_TERMS).alias("block")
    whole = groups.join(sizes, "lang").join(terms.select("lang", block).distinct(), "lang").select(
        "lang", "block", "source", F.lit(-1).cast("long").alias("place"), "n", "size")
    held = counts.select("lang", block, "source", "place", "n", F.lit(0).cast("long").alias("size"))
    found = saved(held.union(whole).groupBy("lang", "block").applyInArrow(_compared, "lang string, source string, item string, place long, value long"), "compared")
    return pairs_of_sources(groups, found.where("place < 0")).unionByName(typical_terms(found.where("place >= 0"), terms))


def pairs_of_sources(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Part ``pair``: the blocks' sums are added; sources of a language without a vocabulary are equal."""
    sums = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (others.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))


def typical_terms(found: DataFrame, terms: DataFrame) -> DataFrame:
    """Part ``term``: the best of all blocks, ties in the terms' order."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return top.drop("item").join(terms.select("place", F.col("term").alias("item")), "place").select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")


def documents_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the wording of all documents' sources, language by language."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
