"""Near duplicates: an exact n-gram Jaccard join in size-banded tiles.

Documents link when the Jaccard similarity of their word-shingle sets reaches a
threshold, and linked documents form groups.

1. Each distinct shingle set gets a 512-bit signature, in which every shingle
   flips one bit, and min-hash keys that bring similar sets together. A pair at
   the threshold of 0.8 shares no key with a probability below 1e-8.
2. Sets with a common key are compared by signature: the bits that differ are a
   lower bound of the shingles that differ, and so bound the overlap from above.
   Pairs within the bound make candidate groups.
3. The sets of each candidate group meet in tiles, where the sorted shingle
   arrays are intersected exactly. Groups with many shingles are cut by size
   band (linked sets differ in size by at most the threshold, so they lie in the
   same or in neighbouring bands) and then into pairs of blocks.

Equal sets are compared once, however many documents have them. Work in a tile
grows with what is still unlinked there: a set that joins a group is not
compared with that group again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopgrid.llm.tables import connected_components, prepare, saved
from shopgrid.llm.words import mix, shingle_sets, text_slices

KEYS, ROWS = 36, 4
SIGNATURE_BITS = 512
#: Sets in one signature tile, and shingles in one exact tile; larger groups are cut into pairs of blocks.
TILE_SETS, TILE_SHINGLES = 20_000, 2_000_000

_FACTORS = (np.random.default_rng(5).integers(0, 2**31, (KEYS, ROWS), dtype=np.uint32) << 1) | 1


def _profiles(texts: pa.Array, width: int) -> dict[str, pa.Array]:
    """Size, identity, signature and min-hash keys of each text's shingle set."""
    values, at = shingle_sets(texts, width)
    sizes, n = np.diff(at), len(at) - 1
    full = np.flatnonzero(sizes)
    starts = at[:-1][full]
    owner = np.repeat(np.arange(n), sizes)
    flips = np.bincount(owner * SIGNATURE_BITS + (values % SIGNATURE_BITS).astype(np.int64), minlength=n * SIGNATURE_BITS)
    bits = np.packbits((flips & 1).astype(np.uint8).reshape(n, SIGNATURE_BITS), axis=1)
    ids, keys = np.zeros((n, 2), dtype=np.uint64), np.zeros((n, KEYS), dtype=np.uint64)
    if len(full):
        with np.errstate(over="ignore"):
            ids[full, 0] = np.add.reduceat(mix(values + np.uint64(1)), starts)
            ids[full, 1] = np.add.reduceat(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
            short = (values >> np.uint64(32)).astype(np.uint32)
            for k in range(KEYS):
                key = np.full(len(full), k + 1, dtype=np.uint64)
                for factor in _FACTORS[k]:
                    key = mix(key + np.minimum.reduceat(short * factor, starts))
                keys[full, k] = key
    fixed = lambda rows, size: pa.array([r.tobytes() for r in rows], pa.binary())
    return {
        "n_shingles": pa.array(sizes.astype(np.int64)),
        "set_id": fixed(ids, 16),
        "bits": fixed(bits, SIGNATURE_BITS // 8),
        "keys": pa.ListArray.from_arrays(pa.array(np.arange(0, n * KEYS + 1, KEYS, dtype=np.int32)), pa.array(keys.view(np.int64).ravel())),
    }


def _profile_rows(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = {"doc_id": part.column("doc_id"), "text_key": part.column("text_key")}
                yield pa.RecordBatch.from_pydict(rows | _profiles(part.column("text"), width))
    return run


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that never split a group, from batches sorted by their group keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            column = batch.column(key)
            change[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
            if held and held[-1].column(key)[-1] != column[0]:
                change[0] = True
        cuts = np.flatnonzero(change)
        if len(cuts):
            done = [*held, batch.slice(0, int(cuts[-1]))]
            if sum(x.num_rows for x in done):
                yield pa.Table.from_batches(done)
            held = [batch.slice(int(cuts[-1]))]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    change = np.zeros(table.num_rows, dtype=bool)
    change[0] = True
    for key in keys:
        column = table.column(key).combine_chunks()
        change[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
    return np.append(np.flatnonzero(change), table.num_rows)


def _binary(column: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, width)


def _within_bound(n: np.ndarray, bits: np.ndarray, own_n: np.ndarray, own_bits: np.ndarray, percent: int) -> np.ndarray:
    """Whether the largest overlap that the differing bits allow reaches the threshold."""
    differ = np.bitwise_count(bits ^ own_bits).sum(axis=-1, dtype=np.int64)
    overlap = np.minimum((n + own_n - differ) // 2, np.minimum(n, own_n))
    return (100 + percent) * overlap >= percent * (n + own_n)


def _linked(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the graph whose edges ``near(i, others)`` tells, comparing with unreached rows only."""
    found, rest = [], np.arange(count)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = near(i, rest)
            found += [(i, j) for j in rest[hit].tolist()]
            queue += rest[hit].tolist()
            rest = rest[~hit]
    return found


def _candidates(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = ["key", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            bounds = _group_bounds(table, keys)
            n = table.column("n_shingles").to_numpy()
            bits = _binary(table.column("bits"), np.uint64, SIGNATURE_BITS // 64)
            sizes = np.diff(bounds)
            group = np.repeat(np.arange(len(sizes)), sizes)
            left, right = [], []
            small = sizes[group] <= 8
            for step in range(1, 8):  # small groups: all pairs at once, by distance of their rows
                i = np.flatnonzero((group[:-step] == group[step:]) & small[:-step])
                i = i[_within_bound(n[i], bits[i], n[i + step], bits[i + step], percent)]
                left.append(i)
                right.append(i + step)
            for g in np.flatnonzero(sizes > 8).tolist():
                start, end = int(bounds[g]), int(bounds[g + 1])
                own_n, own_bits = n[start:end], bits[start:end]
                pairs = _linked(end - start, lambda i, rest: _within_bound(own_n[rest], own_bits[rest], own_n[i], own_bits[i], percent))
                if pairs:
                    i, j = np.array(pairs).T + start
                    left.append(i)
                    right.append(j)
            i, j = np.concatenate(left), np.concatenate(right)
            ids = table.column("set_id").combine_chunks()
            pairs = pa.table({"a": ids.take(pa.array(i)), "b": ids.take(pa.array(j))})
            yield from pairs.group_by(["a", "b"]).aggregate([]).to_batches()
    return run


def _exact_links(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = ["comp", "band", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            bounds = _group_bounds(table, keys)
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                if end - start < 2:
                    continue
                tile = table.slice(start, end - start)
                parts = [shingle_sets(part.column("text"), width) for batch in tile.combine_chunks().to_batches() for part in text_slices(batch)]
                sets = [values[s:e] for values, at in parts for s, e in zip(at.tolist(), at[1:].tolist())]
                n = np.array([len(s) for s in sets])
                bits = _binary(tile.column("bits"), np.uint64, SIGNATURE_BITS // 64)

                def near(i: int, rest: np.ndarray) -> np.ndarray:
                    hit = _within_bound(n[rest], bits[rest], n[i], bits[i], percent)
                    for k in np.flatnonzero(hit).tolist():
                        other = sets[rest[k]]
                        place = np.searchsorted(sets[i], other)
                        place[place == n[i]] = 0
                        overlap = int((sets[i][place] == other).sum())
                        hit[k] = 100 * overlap >= percent * (int(n[i]) + len(other) - overlap)
                    return hit

                pairs = _linked(len(sets), near)
                if pairs:
                    i, j = np.array(pairs).T
                    ids = tile.column("set_id").combine_chunks()
                    yield pa.RecordBatch.from_pydict({"a": ids.take(pa.array(i)), "b": ids.take(pa.array(j))})
    return run


def _block_pairs(block: str, blocks: str) -> F.Column:
    """The pairs (i, j) of blocks that a row of one block takes part in."""
    return F.expr(f"explode(transform(sequence(0, {blocks} - 1), x -> named_struct("
                  f"'i', least(x, {block}), 'j', greatest(x, {block}))))")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``docs`` needs doc_id and text. Returns one row per row of ``docs``: doc_id,
    text_key (a hash of the text), n_shingles, component_id, the smallest doc_id
    that links reach, and root, which only rows of one group share, also where
    doc_ids are null or repeated; it is null for rows without shingles. Null texts and texts without words have no shingles
    and stay alone. Rows with the same doc_id and different texts count as
    different documents. Other columns are not read. An empty table gives an
    empty result. Rows without doc_id keep a null doc_id, and a group of such
    rows alone has a null component_id.
    """
    spark, percent = docs.sparkSession, round(100 * threshold)
    prepare(spark)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    profiles = saved(docs.mapInArrow(
        _profile_rows(width), "doc_id long, text_key long, n_shingles long, set_id binary, bits binary, keys array<long>"), "profiles")
    sets = (profiles.where("n_shingles > 0").groupBy("set_id")
            .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "bits", "keys")).alias("s")).select("set_id", "s.*"))
    sets = saved(sets, "sets")

    keyed = sets.select("set_id", "n_shingles", "bits", F.explode("keys").alias("key"))
    crowded = saved(keyed.groupBy("key").count().where(F.col("count") > TILE_SETS)
                    .select("key", F.ceil(F.col("count") / TILE_SETS).cast("int").alias("blocks")), "crowded")
    tiles = (keyed.join(crowded, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
             .select("key", "set_id", "n_shingles", "bits", _block_pairs("block", "blocks").alias("t")).select("*", "t.i", "t.j").drop("t"))
    met = (tiles.withColumn("rows", F.count("*").over(Window.partitionBy("key", "i", "j"))).where("rows > 1").drop("rows"))
    candidates = connected_components(met.mapInArrow(_candidates(percent), "a binary, b binary"))

    links = _tile_links(docs, sets, saved(candidates, "candidates"), width, percent)
    groups = connected_components(links)
    member = profiles.select("doc_id", "text_key", "n_shingles", "set_id").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    member = saved(member, "members")
    lowest = member.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (member.withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root"))).join(lowest, "root", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "root"))


def _tile_links(docs: DataFrame, sets: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links within the candidate groups, as a spanning forest per tile."""
    rows = (sets.select("set_id", "doc_id", "text_key", "n_shingles", "bits")
            .join(candidates.select(F.col("node").alias("set_id"), F.col("root").alias("comp")), "set_id"))
    heavy = saved(rows.groupBy("comp").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > TILE_SHINGLES), "heavy")
    band = F.floor(F.log("n_shingles") / -math.log(percent / 100) + 1e-9).cast("int")
    rows = (rows.join(heavy, "comp", "left")
            .withColumn("band", F.explode(F.when(F.col("total").isNull(), F.array(F.lit(-1))).otherwise(F.array(band, band + 1)))).drop("total"))
    rows = saved(rows, "banded")
    cut = saved(rows.where("band >= 0").groupBy("comp", "band").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("blocks")), "cut")
    tiles = (rows.join(cut, ["comp", "band"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
             .select("comp", "band", "set_id", "doc_id", "text_key", "bits", _block_pairs("block", "blocks").alias("t")).select("*", "t.i", "t.j").drop("t"))
    texts = tiles.join(docs, (tiles.doc_id.eqNullSafe(docs.doc_id)) & (tiles.text_key == docs.text_key)).select(
        "comp", "band", "i", "j", "set_id", "bits", "text")
    return (texts.repartition("comp", "band", "i", "j").sortWithinPartitions("comp", "band", "i", "j")
            .mapInArrow(_exact_links(width, percent), "a binary, b binary"))


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Documents without words stay, but for repeated rows of the same doc_id and
    text, of which one stays. Rows without doc_id go if their group has one with.
    ``docs`` has no column that begins with two underscores.
    """
    groups = near_duplicate_groups(docs, threshold, width)
    alone = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_key"))
    first = groups.groupBy("root", alone).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"), F.count("*").alias("__rows"))
    first = saved(first.select(F.col("first.doc_id").alias("__doc"), F.col("first.text_key").alias("__key"), "__rows"), "first")
    kept = docs.withColumn("__own", F.xxhash64("text")).join(first, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("__own") == F.col("__key")))
    # only rows that share their group need to be looked at for repeated ones
    kept = kept.where("__rows = 1").union(kept.where("__rows > 1").dropDuplicates(["__doc", "__key"]))
    return kept.select(*docs.columns)


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")
