"""Best-fit packing of tokenised documents into training sequences.

Texts become token ids; longer documents are cut into full-length pieces. The
pieces are then packed by hierarchical residual packing: each partition packs
its pieces by best fit, longest first; nearly full sequences are done, and the
others go on as single items into a round with fewer partitions, until one
partition holds them all or no two of them fit together.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopgrid.llm.tables import prepare, saved
from shopgrid.llm.words import text_slices

CAPACITY, END_ID = 4096, 1
#: Items that one task packs, and the share of its capacity from which a sequence counts as full.
ITEMS_PER_TASK, FULL = 100_000, 0.995
#: Words whose ids a worker remembers; others are encoded each time they occur.
KNOWN_WORDS, KNOWN_LENGTH = 1_000_000, 40

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class _WordIds(dict):
    """Token ids of words as little-endian bytes, encoded on first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= KNOWN_LENGTH and len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids


_KNOWN: dict[int, _WordIds] = {}


def _word_ids(model: Broadcast) -> _WordIds:
    """The worker's word table, which lasts over the tasks that the worker runs."""
    key = hash(model.value)
    if key not in _KNOWN:
        _KNOWN.clear()
        _KNOWN[key] = _WordIds(Tokenizer.from_str(model.value))
    return _KNOWN[key]


def _encode(model: Broadcast, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(model)
        for batch in batches:
            for part in text_slices(batch):
                rows: list[tuple] = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = b"".join(map(known.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])
    return run


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces of ``capacity`` tokens.

    One row per piece: doc_id, piece (from 0), start (the document's tokens
    before it), length, and ids (little-endian unsigned 32-bit). Null and empty
    texts give one piece that holds only the end token. Repeated rows give
    repeated pieces. Only doc_id and text are read.

    No token of a word-level vocabulary spans a space or line break, so a text
    is encoded word by word, and each worker encodes a frequent word once.
    """
    prepare(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as handle:
        model = docs.sparkSession.sparkContext.broadcast(handle.read())
    return docs.select("doc_id", "text").mapInArrow(_encode(model, capacity, end_id), PIECE_SCHEMA)


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The bin and the offset of each item; items come longest first, and each goes where the least room is left."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, placed = 0, 0, []  # rooms: bit r is set while some bin has room r
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, own, bins = capacity, bins, bins + 1
        placed.append((own, capacity - room))
        if room > length:
            open_bins[room - length].append(own)
            rooms |= 1 << (room - length)
    return placed


def _pack(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        item, length = table.column("item").to_numpy(), table.column("length").to_numpy()
        own, offset = np.array(best_fit(length.tolist(), capacity), dtype=np.int64).T
        fill = np.bincount(own, weights=length).astype(np.int64)
        first = np.flatnonzero(offset == 0)  # the item that opened each bin names it
        yield pa.RecordBatch.from_pydict({"item": item, "bin": item[first][own], "offset": offset, "fill": fill[own]})
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces into as few sequences of at most ``capacity`` as best fit can.

    ``pieces`` needs a length from 1 to ``capacity``. Returns its rows and
    columns with sequence_id and offset; within a sequence the pieces follow
    each other without gaps. An empty table gives an empty result.
    """
    pieces = saved(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    items = pieces.where(F.col("length") < capacity).select("item", "length")
    rounds: list[DataFrame] = []
    count = items.count()
    while count:
        parts = -(-count // ITEMS_PER_TASK)
        placed = saved(items.repartition(parts, F.xxhash64("item", F.lit(len(rounds))))
                       .sortWithinPartitions(F.desc("length"), "item")
                       .mapInArrow(_pack(capacity), "item long, bin long, offset long, fill long"), "placed")
        rounds.append(placed)
        items = placed.where((F.col("offset") == 0) & (F.col("fill") < FULL * capacity)).select(F.col("bin").alias("item"), F.col("fill").alias("length"))
        if parts == 1:
            break
        # a sequence without room for the shortest one can't merge any more; the rest meet in new partitions
        count, shortest = items.agg(F.count("*"), F.min("length")).first()
        if count:
            items = items.where(F.col("length") <= capacity - shortest)
            count = items.count()
    out = pieces.withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
    for placed in rounds:
        step = placed.select(F.col("item").alias("sequence_id"), "bin", F.col("offset").alias("shift"))
        out = out.join(step, "sequence_id", "left").withColumns(
            {"sequence_id": F.coalesce("bin", "sequence_id"), "offset": F.col("offset") + F.coalesce("shift", F.lit(0))}).drop("bin", "shift")
    return out.drop("item")


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Training sequences: sequence_id, length, ids (little-endian unsigned 32-bit) and the doc_ids inside, in order."""
    pieces = pack(tokenised_pieces(docs, tokenizer_file, capacity, end_id), capacity)
    own = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), own.alias("own")).select(
        "sequence_id", "length", F.expr("aggregate(own.ids, cast('' as binary), (x, y) -> concat(x, y))").alias("ids"),
        F.col("own.doc_id").alias("doc_ids"))


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its token ids."""
    pieces = tokenised_pieces(docs, tokenizer_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces packed into sequences of 4096 tokens."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file())
