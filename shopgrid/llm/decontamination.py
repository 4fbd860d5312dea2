"""Benchmark decontamination by latent semantic retrieval.

Documents are read as overlapping passages. A distributed randomised SVD of
TF-IDF passages gives a latent space in which passages near a benchmark item are
found by cosine, also when words were changed. Items longer than a passage are
looked for in parts. Each candidate is then confirmed where the whole item would
lie around it: the longest common subsequence of words must cover most of the
item, or a good part of it together with the item's answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.tables import prepare, saved
from shopgrid.llm.words import span_hashes, term_spans, text_bytes, text_slices

#: A passage has PASSAGE blocks of BLOCK words, and one begins at every block.
BLOCK, PASSAGE = 16, 4
#: Dimensions of the latent space and refining rounds of the SVD.
RANK, ROUNDS = 256, 2
#: Words of texts that a task gathers before it pairs them and passes the sums on.
WORDS_HELD = 1 << 22
#: Words that are paired at a time.
WORDS_PAIRED = 1 << 15
#: Word matrices of up to this many entries are added up in place, larger ones by sorting.
ENTRIES = 1 << 25
#: Parts of benchmark items that share a latent space; fewer than its dimensions, as unlike parts need one each.
PARTS = 200
#: Latent spaces, of about 5 MB each, that one pass over the corpus fits, and one searches.
SPACES = 10
#: A part's vector holds this many of its rarest words.
ITEM_WORDS = 24
#: Words that occur more often than once in 1 / COMMON passages tell nothing about an item.
COMMON = 0.05
#: Vectors that are added at a time.
ROWS_AT_A_TIME = 1 << 12
#: Hash buckets in which words are counted.
BUCKETS = 1 << 16
#: Least cosine of a candidate; least share of an item's words in order, alone and with its answer; the same for the answer.
COSINE, COVERED, COVERED_WITH_ANSWER, ANSWER_COVERED = 0.2, 0.6, 0.45, 0.8

FOUND = "doc_id long, text_key long, item_id long, covered double, answered boolean"


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and the number of words before each text.

    Words are runs of letters and digits; scripts written without spaces have a word per character.
    """
    raw, at = text_bytes(pc.utf8_lower(texts))
    starts, lengths, before = term_spans(raw, at)
    return span_hashes(raw, starts, lengths), before


def item_parts(words: int) -> int:
    """In how many parts, none longer than a passage, an item of so many words is looked for."""
    return max(1, -(-words // (BLOCK * PASSAGE)))


def _blocks(before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every block of ``size`` words of every text, and the number of blocks before each text."""
    count = -(-np.diff(before) // size)
    first = np.concatenate(([0], np.cumsum(count)))
    return np.repeat(before[:-1] - size * first[:-1], count) + size * np.arange(first[-1]), first


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the words of each bucket occur."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for part in text_slices(batch):
            words, _ = text_words(part.column("text"))
            total += np.bincount((words % BUCKETS).astype(np.int64), minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Passages for each occurrence of a bucket's words, as a logarithm, counted over all documents."""
    n = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(_word_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        n[row.bucket] = row.n
    return np.log1p(n.sum() / (BLOCK * PASSAGE) / np.maximum(n, 1)).astype(np.float32)


def common_words(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each of the item's words."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    rest = full
    for mask in filter(None, map(masks.get, words)):
        hit = rest & mask
        rest = ((rest + hit) | (rest - hit)) & full
    return len(item) - rest.bit_count()


def _block_sums(space: np.ndarray, rows: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Sums of the given rows of ``space`` between the edges: first rows, second rows and so on are added at a time."""
    sums = np.zeros((len(edge) - 1, space.shape[1]), dtype=np.float32)
    own, start = np.arange(len(sums)), edge[:-1]
    while len(own := own[start[own] < edge[own + 1]]):
        for some in np.array_split(own, -(-len(own) // ROWS_AT_A_TIME)):
            sums[some] += space[rows[start[some]]]
        start = start + 1
    return sums


class LatentItems:
    """Benchmark items in the latent space of TF-IDF passages over the items' rarest words."""

    def __init__(self, ids: list[int], texts: list[str], answers: list[str], rarity: np.ndarray):
        words, before = text_words(pa.array(texts, pa.string()))
        answer, ends = text_words(pa.array(answers, pa.string()))
        self.ids, self.rarity = ids, rarity
        items = [words[s:e] for s, e in zip(before, before[1:])]
        self.words = [self._telling(own) if len(self._telling(own)) >= 4 else own.tolist() for own in items]
        self.answers = [self._telling(answer[s:e]) for s, e in zip(ends, ends[1:])]
        parts = [(k, part) for k, own in enumerate(items) for part in np.array_split(own, item_parts(len(own)))]
        self.item, size = np.array([k for k, _ in parts], dtype=np.int64), np.array([len(part) for _, part in parts], dtype=np.int64)
        # the item's words before and after each part
        self.ahead = np.cumsum(size) - size - before[self.item]
        self.behind = np.diff(before)[self.item] - self.ahead - size
        rarest = [own[np.argsort(-self._rarity(own), kind="stable")[:ITEM_WORDS]] for own in (np.unique(part) for _, part in parts)]
        self.vocabulary = np.unique(np.concatenate(rarest)) if rarest else np.zeros(1, dtype=np.uint64)
        self.weight = self._rarity(self.vocabulary)
        self.vectors = np.zeros((len(parts), len(self.vocabulary)), dtype=np.float32)
        for k, own in enumerate(rarest):
            spot = np.searchsorted(self.vocabulary, parts[k][1][np.isin(parts[k][1], own)])
            np.add.at(self.vectors[k], spot, self.weight[spot])
        self.vectors /= np.maximum(np.linalg.norm(self.vectors, axis=1, keepdims=True), 1e-9)

    def _rarity(self, words: np.ndarray) -> np.ndarray:
        return self.rarity[(words % BUCKETS).astype(np.int64)]

    def _telling(self, words: np.ndarray) -> list[int]:
        """The words that are not common."""
        return words[self._rarity(words) >= np.log1p(1 / COMMON)].tolist()

    def place(self, space: np.ndarray) -> None:
        """Use the columns of ``space`` as the latent dimensions.

        A passage's products with the parts are sums over its words, so each word's own are
        taken here once, unless there are more parts than dimensions.
        """
        self.space = (space * self.weight[:, None]).astype(np.float32)
        latent = self.vectors @ space
        self.latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        if len(self.latent) <= self.space.shape[1]:
            self.space, self.latent = self.space @ self.latent.T, None
        del self.vectors  # the search does without them

    def known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that the vocabulary has, and their rows there."""
        spot = np.searchsorted(self.vocabulary, words)
        spot[spot == len(self.vocabulary)] = 0
        place = np.flatnonzero(self.vocabulary[spot] == words)
        return place, spot[place]

    def passages(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cosine of every passage with every part, the passage's first word and its end."""
        starts, first = _blocks(before, BLOCK)
        last = np.repeat(first[1:], np.diff(first)) - 1
        ends = np.minimum(starts + BLOCK * PASSAGE, np.repeat(before[1:], np.diff(first)))
        place, rows = self.known(words)
        sums = _block_sums(self.space, rows, np.searchsorted(place, np.append(starts, len(words))))
        total, block = sums.copy(), np.arange(len(starts))
        for step in range(1, PASSAGE):
            beyond = np.flatnonzero(block + step > last)  # the text ends before
            whole = total[beyond]
            total[:-step] += sums[step:]
            total[beyond] = whole
        size = np.concatenate(([0], np.cumsum(self._rarity(words).astype(np.float64) ** 2)))
        total /= np.sqrt(np.maximum(size[ends] - size[starts], 1e-9))[:, None].astype(np.float32)
        return total if self.latent is None else total @ self.latent.T, starts, ends

    def pairs(self, words: np.ndarray, before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The transposed times the plain TF-IDF matrix of disjoint passages, some passages at a time.

        The parts of its entries are given by row * words + column and their value,
        for each pair of words in one triangle, for a word with itself by halves.
        """
        starts, _ = _blocks(before, BLOCK * PASSAGE)
        place, rows = self.known(words)
        edge = np.append(starts, len(words))
        size = np.concatenate(([0], np.cumsum(self._rarity(words).astype(np.float64) ** 2)))
        norm = np.sqrt(np.maximum(size[edge[1:]] - size[edge[:-1]], 1e-9))
        bounds = np.searchsorted(place, edge)
        cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, len(place), WORDS_PAIRED)), len(starts)))
        for first, last in zip(cuts, cuts[1:]):
            known = np.diff(bounds[first:last + 1])
            own = rows[bounds[first]:bounds[last]]
            value = self.weight[own] / np.repeat(norm[first:last], known)
            left = np.repeat(np.cumsum(known), known) - np.arange(len(own))  # words up to the passage's end
            found, products, near = [own * len(self.vocabulary) + own], [value * value / 2], np.arange(len(own))
            for step in range(1, BLOCK * PASSAGE):
                near = near[left[near] > step]
                if not len(near):
                    break
                one, other = own[near], own[near + step]
                found.append(np.minimum(one, other) * len(self.vocabulary) + np.maximum(one, other))
                products.append(value[near] * value[near + step])
            yield np.concatenate(found), np.concatenate(products)

    def matches(self, words: np.ndarray, before: np.ndarray, cosine: float = COSINE) -> Iterator[tuple[int, int, float, bool]]:
        """(text, item, share of the item's words found in order, answer found) of every confirmed item."""
        near_parts, starts, ends = self.passages(words, before)
        passage, part = np.nonzero(near_parts >= cosine)
        owner = np.searchsorted(before, starts[passage], side="right") - 1
        best: dict[tuple[int, int], tuple[float, bool]] = {}
        first, last = starts[passage] - self.ahead[part] - BLOCK, ends[passage] + self.behind[part] + BLOCK
        for text, k, start, end in zip(owner.tolist(), self.item[part].tolist(), first.tolist(), last.tolist()):
            near = words[max(before[text], start):min(before[text + 1], end)].tolist()
            covered = common_words(self.words[k], near) / len(self.words[k])
            if covered > best.get((text, k), (0.0, False))[0]:
                answer = self.answers[k]
                best[text, k] = covered, bool(answer) and common_words(answer, near) >= ANSWER_COVERED * len(answer)
        for (text, k), (covered, answered) in best.items():
            if covered >= (COVERED_WITH_ANSWER if answered else COVERED):
                yield text, self.ids[k], covered, answered


def _summed(keys: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key below ``size`` once, with the sum of its values, which are positive."""
    if size <= ENTRIES:
        total = np.bincount(keys, values, size)
        found = np.flatnonzero(total)
        return found, total[found]
    order = np.argsort(keys)
    found = keys[order]
    first = np.flatnonzero(np.diff(found, prepend=-1))
    return found[first], np.add.reduceat(values[order], first)


def _sums(parts: Iterator[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys below ``size`` with the sums of their values, for all parts together if the keys are few enough."""
    if size > ENTRIES:
        yield from (_summed(keys, values, size) for keys, values in parts)
        return
    total = np.zeros(size)
    for keys, values in parts:
        np.add.at(total, keys, values)
    found = np.flatnonzero(total)
    yield found, total[found]


def _word_pairs(docs: DataFrame, models: list[LatentItems]) -> DataFrame:
    """(space, word, others, values): the rows of each space's word matrix, added up over the passages of all documents.

    The row of word -1 holds the number of passages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def sums(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for space, items in enumerate(shared.value):
            width = len(items.vocabulary)
            for found, values in _sums((part for words, before in held for part in items.pairs(words, before)), width**2):
                yield pa.RecordBatch.from_pydict({"space": pa.array([space] * len(found), pa.int32()), "word": found // width, "other": found % width, "value": values})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passages = [], 0
        for batch in batches:
            for part in text_slices(batch):
                words, before = text_words(part.column("text"))
                if len(words):
                    held.append((words, before))
                    passages += len(_blocks(before, BLOCK * PASSAGE)[0])
                if sum(len(words) for words, _ in held) > WORDS_HELD:
                    yield from sums(held)
                    held = []
        yield from sums(held) if held else ()
        if passages:
            yield pa.RecordBatch.from_pydict({"space": pa.array([0], pa.int32()), "word": [-1], "other": [-1], "value": [float(passages)]})

    sums = docs.select("text").mapInArrow(run, "space int, word long, other long, value double").groupBy("space", "word", "other").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))
    return (sums.select("space", F.explode(both).alias("pair"), "value").groupBy("space", "pair.word")
            .agg(F.collect_list(F.struct("pair.other", "value")).alias("row"))
            .select("space", "word", F.col("row.other").alias("others"), F.col("row.value").alias("values")))


def _fit_spaces(models: list[LatentItems], docs: DataFrame) -> list[np.ndarray]:
    """For each model, the right singular vectors of all documents' passages and the items, by randomised subspace iteration.

    The documents are read once, for the products of their passages' words.
    Each round then multiplies the words' rows with the current directions in the
    tasks, so that only a vector for each word comes back.
    """
    rows = saved(_word_pairs(docs, models), "word_pairs")
    counted = rows.where("word < 0").select(F.get("values", F.lit(0)).alias("passages")).first()
    passages = counted.passages if counted else 1.0
    spaces = [np.random.default_rng(7).standard_normal((len(m.vocabulary), min(RANK, len(m.vocabulary)))) for m in models]
    for _ in range(ROUNDS):
        spaces = [np.linalg.qr(space)[0].astype(np.float32) for space in spaces]
        shared = docs.sparkSession.sparkContext.broadcast(spaces)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                products = [(np.asarray(values.values, dtype=np.float32) @ shared.value[space][np.asarray(others.values)]).astype("<f4").tobytes()
                            for space, others, values in zip(batch.column("space").to_pylist(), batch.column("others"), batch.column("values"))]
                yield pa.RecordBatch.from_arrays([batch.column("space"), batch.column("word"), pa.array(products, pa.binary())], names=["space", "word", "product"])

        totals = [np.zeros(space.shape) for space in spaces]
        for row in rows.where("word >= 0").mapInArrow(run, "space int, word long, product binary").toLocalIterator():
            totals[row.space][row.word] = np.frombuffer(row.product, dtype="<f4")
        # the items weigh as much as the passages, so that the space keeps them apart
        spaces = [total / passages + m.vectors.T @ (m.vectors @ space) / max(len(m.vectors), 1) for total, m, space in zip(totals, models, spaces)]
    return [np.linalg.qr(space)[0].astype(np.float32) for space in spaces]


def _fit_space(items: LatentItems, docs: DataFrame) -> np.ndarray:
    return _fit_spaces([items], docs)[0]


def _last_sentence(text: str) -> str:
    return ([s for s in re.split(r"[.!?]+\s+|[。！？]+|\n", text.strip()) if s.strip()] or [""])[-1]


def _item_blocks(rows: Iterator[Row]) -> Iterator[list[Row]]:
    """All items in their order, in blocks of up to ``PARTS`` parts; an item with more has its own block."""
    block, total = [], 0
    for row in rows:
        parts = item_parts(len(text_words(pa.array([row.text]))[0]))
        if block and total + parts > PARTS:
            yield block
            block, total = [], 0
        block.append(row)
        total += parts
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items, verbatim or reworded.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text, and may have
    an answer; without one, the item's last sentence counts as its answer.
    Returns one row per document and item found: doc_id, text_key (a hash of the
    text), item_id, covered (the share of the item's words found in order) and
    answered. Null and empty texts match nothing. Items without a letter are
    ignored. The benchmark is taken in blocks of about ``PARTS`` parts. For every
    ``SPACES`` blocks the documents are read once to fit their latent spaces and
    once to search them.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    benchmark = saved(benchmark.where(F.col("text").rlike(r"\p{L}")).select("item_id", "text", answer.alias("answer")).distinct(), "benchmark")
    rarity = word_rarity(docs)
    found = spark.createDataFrame([], FOUND)
    blocks = _item_blocks(benchmark.orderBy("item_id", "text").toLocalIterator())
    while some := list(islice(blocks, SPACES)):
        spaces = [LatentItems([r.item_id for r in block], [r.text for r in block], [r.answer or _last_sentence(r.text) for r in block], rarity) for block in some]
        for items, space in zip(spaces, _fit_spaces(spaces, docs)):
            items.place(space)
        found = found.union(docs.mapInArrow(_search(spark.sparkContext.broadcast(spaces)), FOUND))
    return found


def _search(shared: Broadcast[list[LatentItems]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, before = text_words(part.column("text"))
                hits = [hit for items in shared.value for hit in items.matches(words, before)] if len(words) else []
                if hits:
                    text, item, covered, answered = zip(*hits)
                    at = pa.array(text)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part.column("doc_id").take(at), "text_key": part.column("text_key").take(at),
                        "item_id": pa.array(item, pa.int64()), "covered": pa.array(covered), "answered": pa.array(answered)})
    return run


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark item is found."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key")).distinct()
    return docs.join(saved(found, "found"), docs["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64(docs["text"]) == F.col("__key")), "left_anti")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the items found."""
    found = contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "item_id", "covered", "answered")
