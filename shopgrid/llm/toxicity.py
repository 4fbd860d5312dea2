"""Toxicity scores from the nearest labelled documents.

Documents are TF-IDF vectors over the words and word stems that the labelled
examples link with toxicity. The exact nearest examples by cosine come from an
inverted index in blocks: each block's largest weight per term bounds its
cosines from above, so blocks that cannot hold a nearest example are skipped.
The examples vote with their similarity; the vote is the score, and the voters'
ids are its evidence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.jaccard_join import near_duplicate_groups
from shopgrid.llm.tables import held_out, prepare, saved
from shopgrid.llm.words import NOT_LETTERS, mix, span_hashes, text_bytes, text_slices, word_spans

#: Most labelled documents of one label that serve as examples, chosen by a hash of their ids.
EXAMPLES_PER_LABEL = 4000
#: Most terms of the vocabulary, the least documents with a term, and its least chi-square statistic.
TERMS, TERM_DOCUMENTS, TERM_CHI_SQUARE = 2048, 4, 20.0
NEIGHBOURS, BLOCK = 15, 64
#: Bytes of a word's stem.
STEM = 4
#: Weight of the general toxic share among the votes.
PRIOR_VOTE = 0.5


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and stems, and the text that each belongs to."""
    raw, at = text_bytes(texts)
    starts, lengths, before = word_spans(raw, at, NOT_LETTERS)
    stems = mix(span_hashes(raw, starts, np.minimum(lengths, STEM)) + np.uint64(1))
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    return np.concatenate((span_hashes(raw, starts, lengths), stems)), np.concatenate((owner, owner))


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each example."""
    for batch in batches:
        for part in text_slices(batch):
            terms, owner = _terms(part.column("text"))
            found = [np.unique(terms[owner == i]).view(np.int64) for i in range(part.num_rows)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "toxic": part.column("toxic"), "text": part.column("text"), "terms": pa.array(found, pa.list_(pa.int64()))})


def unlike_examples(examples: DataFrame) -> DataFrame:
    """One example of each group of near duplicates, and all examples without words.

    ``examples`` has doc_id, text and toxic. If a group's labels differ, a toxic
    example stands for it; among equal labels the smallest doc_id does.
    """
    groups = near_duplicate_groups(examples).join(examples.select("doc_id", "toxic").distinct(), "doc_id")
    wordless = F.when(F.col("root").isNull(), F.struct("doc_id", "text_key"))
    first = groups.groupBy("root", wordless).agg(F.min(F.struct(-F.col("toxic"), "doc_id", "text_key")).alias("first")).select("first.doc_id", "first.text_key")
    return (examples.withColumn("text_key", F.xxhash64("text")).join(first, ["doc_id", "text_key"], "left_semi")
            .dropDuplicates(["doc_id", "text_key"]).select(*examples.columns))


def _counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) for the vocabulary's terms; ``vocabulary`` is sorted."""
    terms, owner = _terms(texts)
    place = np.searchsorted(vocabulary, terms)
    place[place == len(vocabulary)] = 0
    known = vocabulary[place] == terms
    code, n = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
    return code // len(vocabulary), code % len(vocabulary), n


def _document_counts(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            docs += batch.num_rows
            for part in text_slices(batch):
                total += np.bincount(_counts(part.column("text"), vocabulary)[1], minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, len(vocabulary)), "n": np.concatenate(([docs], total))})
    return run


def _example_counts(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the index needs of each example: its known terms and how often they occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                owner, term, n = _counts(part.column("text"), vocabulary)
                at = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "toxic": part.column("toxic"),
                    "terms": pa.ListArray.from_arrays(at, pa.array(term, pa.int64())), "counts": pa.ListArray.from_arrays(at, pa.array(n, pa.int64()))})
    return run


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors, in blocks with their largest weight per term."""

    def __init__(self, vocabulary: np.ndarray, idf: np.ndarray, examples: pa.Table, share: float, weights: tuple[float, float]):
        self.vocabulary, self.idf, self.share = vocabulary, idf, share
        terms, counts = (examples.column(c).combine_chunks() for c in ("terms", "counts"))
        owner = np.repeat(np.arange(len(terms)), np.asarray(terms.value_lengths(), dtype=np.int64))
        term = terms.flatten().to_numpy()
        weight = self._unit(owner, term, counts.flatten().to_numpy(), len(terms))
        vectors = np.zeros((examples.num_rows, len(vocabulary)), dtype=np.float32)
        vectors[owner, term] = weight
        # examples with the same leading term share blocks, which keeps the bounds tight
        order = np.lexsort((-vectors.max(axis=1, initial=0), vectors.argmax(axis=1) if len(vocabulary) else np.zeros(examples.num_rows)))
        filled = order[vectors[order].any(axis=1)]
        toxic, ids = examples.column("toxic").to_numpy(), examples.column("doc_id").to_numpy()
        self.vectors_by_term = np.ascontiguousarray(vectors[filled].T)
        self.toxic, self.ids = toxic[filled], ids[filled]
        self.votes = np.where(self.toxic == 1, weights[1], weights[0])
        cuts = np.arange(0, len(filled), BLOCK)
        self.most = np.maximum.reduceat(self.vectors_by_term, cuts, axis=1) if len(filled) else np.zeros((len(vocabulary), 0), np.float32)
        bare = ~vectors.any(axis=1)
        bare_votes = np.where(toxic[bare] == 1, weights[1], weights[0])
        #: Score of a text without any known term: the toxic share of such examples.
        self.bare = float((bare_votes * toxic[bare]).sum() + PRIOR_VOTE * share) / float(bare_votes.sum() + PRIOR_VOTE)

    def _unit(self, owner: np.ndarray, term: np.ndarray, n: np.ndarray, count: int) -> np.ndarray:
        """TF-IDF weights, scaled so that each text's vector has length 1."""
        weight = (1 + np.log(n)) * self.idf[term]
        norm = np.sqrt(np.bincount(owner, weights=weight**2, minlength=count))
        return (weight / norm[owner]).astype(np.float32)

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact nearest examples of one vector, and their cosines."""
        bound = weight @ self.most[term]
        rows, cosines = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(cosines) == NEIGHBOURS and bound[block] < cosines[-1]:
                break
            start = block * BLOCK
            own = weight @ self.vectors_by_term[term, start:start + BLOCK]
            rows, cosines = np.concatenate((rows, np.arange(start, start + len(own)))), np.concatenate((cosines, own))
            best = np.lexsort((rows, -cosines))[:NEIGHBOURS]
            rows, cosines = rows[best], cosines[best]
        return rows[cosines > 0], cosines[cosines > 0]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        owner, term, n = _counts(texts, self.vocabulary)
        weight = self._unit(owner, term, n, len(texts))
        scores, evidence = np.full(len(texts), self.bare), [[] for _ in range(len(texts))]
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(owner)]):
            rows, cosines = self.nearest(term[start:end], weight[start:end])
            if len(rows):
                vote = cosines * self.votes[rows] / self.votes[rows].mean()
                scores[owner[start]] = (vote @ self.toxic[rows] + PRIOR_VOTE * self.share) / (vote.sum() + PRIOR_VOTE)
                evidence[owner[start]] = self.ids[rows].tolist()
        return scores, evidence


def _empty_index() -> ExampleIndex:
    ints, lists = pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64()))
    none = pa.table({"doc_id": ints, "toxic": ints, "terms": lists, "counts": lists})
    return ExampleIndex(np.zeros(1, np.uint64), np.zeros(1), none, 0.0, (1.0, 1.0))


def fit_examples(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Choose examples among the labelled documents and index them.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; other
    rows are ignored). At most ``EXAMPLES_PER_LABEL`` documents of each label
    serve as examples; near copies among them count once (see
    ``unlike_examples``). The label shares come from all labels, the document
    frequencies from all documents.
    """
    prepare(docs.sparkSession)
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not totals:
        return _empty_index()
    chosen = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_LABEL) for t in (0, 1)]
    chosen = saved(chosen[0].union(chosen[1]), "chosen")
    labelled = saved(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled")
    rows = saved(unlike_examples(labelled).mapInArrow(_example_rows, "doc_id long, toxic long, text string, terms array<long>"), "examples")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean + toxic:
        return _empty_index()
    a, b = F.col("in_toxic"), F.col("n") - F.col("in_toxic")
    c, d = toxic - a, clean - b
    strength = (clean + toxic) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * F.lit(float(max(1, toxic))) * F.lit(float(max(1, clean))))
    terms = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("n"))
             .where((F.col("n") >= TERM_DOCUMENTS) & (c + d > 0)).withColumn("strength", strength)
             .where(F.col("strength") >= TERM_CHI_SQUARE).orderBy(F.desc("strength"), "term").limit(TERMS).select("term"))
    vocabulary = np.sort(np.array([r.term for r in terms.collect()] or [0], dtype=np.int64).view(np.uint64))
    found = docs.select("text").mapInArrow(_document_counts(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(len(vocabulary) + 1)
    for r in found:
        n[r.term + 1] = r.n
    idf = np.log1p(n[0] / np.maximum(n[1:], 1))
    weights = tuple(totals.get(t, 0) / max(1, sizes.get(t, 0)) for t in (0, 1))
    share = totals.get(1, 0) / sum(totals.values())
    examples = rows.select("doc_id", "toxic", "text").mapInArrow(
        _example_counts(vocabulary), "doc_id long, toxic long, terms array<long>, counts array<long>").orderBy("doc_id").toArrow()
    return ExampleIndex(vocabulary, idf, examples, share, weights)


def toxicity_column(spark: SparkSession, index: ExampleIndex) -> Callable[[str], Column]:
    """A column function of texts: the likeliness of label 1 (score) and the ids of the nearest examples (evidence)."""
    prepare(spark)
    model = spark.sparkContext.broadcast(index)

    @F.arrow_udf("score double, evidence array<long>")
    def scored(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [model.value.score(part.column("text")) for part in text_slices(rows)]
        scores = np.concatenate([scores for scores, _ in parts]) if parts else np.zeros(0)
        evidence = pa.array([ids for _, found in parts for ids in found], pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), evidence], ["score", "evidence"])

    return scored


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """(doc_id, score, evidence) for every row of ``docs``.

    Texts without a known term, null and empty ones included, get the score of
    such examples and no evidence. Only doc_id and text are read.
    """
    return docs.select("doc_id", toxicity_column(docs.sparkSession, index)("text").alias("toxicity")).select("doc_id", "toxicity.*")


def without_toxic(docs: DataFrame, index: ExampleIndex, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``limit``."""
    return docs.where(toxicity_column(docs.sparkSession, index)(docs["text"]).getField("score") < limit)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; one fifth of the labels is left out of learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(5, 0))
    scored = score_toxicity(docs, fit_examples(docs, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
