"""Language identification by a linear-chain conditional random field over words.

Each word has features for its affixes, its letter trigrams and the word itself
(a learned lexicon). Learned transitions between neighbouring words' languages
let the labels change inside a text, as in code-switched writing. Forward-backward
gives every word's language probabilities; a document gets the language with the
largest share of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopgrid.llm.tables import held_out, prepare
from shopgrid.llm.words import LOWER, NOT_LETTERS, mix, span_hashes, text_bytes, text_slices, word_spans

#: Learning takes this many passages of each language, one from a document, each of this many words.
PASSAGES, PASSAGE_WORDS = 2000, 32
#: Longest chain of words that forward-backward labels together. Longer texts are labelled chain by chain,
#: each with some words of its neighbours, so that what stands before and after a cut still counts.
CHAIN, CONTEXT = 64, 16
#: Label weights that are held at a time, so that many languages need no more memory than few.
HELD = 2_000_000
BUCKETS = 1 << 16
EPOCHS, BATCH, RATE, DECAY = 6, 128, 0.3, 1e-5
UNKNOWN = "und"


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all words: one row of affix and lexicon buckets per word, and its trigrams' buckets.

    Returns the affix table, the trigram buckets, where each word's trigrams
    begin, and the number of words before each text.
    """
    raw, at = text_bytes(texts)
    starts, lengths, before = word_spans(raw, at, NOT_LETTERS)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none.reshape(0, 4), none, none, before
    spans = ((starts, lengths), (starts, np.minimum(lengths, 3)), (starts + lengths - np.minimum(lengths, 3), np.minimum(lengths, 3)),
             (starts + lengths - np.minimum(lengths, 2), np.minimum(lengths, 2)))
    fixed = np.stack([(mix(span_hashes(raw, *span) + np.uint64(k)) % BUCKETS).astype(np.int64) for k, span in enumerate(spans)], axis=1)
    # the words' bytes, each word followed by two spaces, so that trigrams mark its end
    first = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(starts)), lengths)
    place = np.arange(len(word)) - first[word]
    padded = np.full(len(word) + 2 * len(starts), 32, dtype=np.uint32)
    own = np.arange(len(word)) + 2 * word
    padded[own] = LOWER[raw[starts[word] + place]]
    code = padded[own] | padded[own + 1] << 8 | padded[own + 2] << 16
    return fixed, ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), first, before


def forward_backward(scores: np.ndarray, valid: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled weights of the labels of many chains: each word's own, with all before it, and of all after it.

    ``scores`` is (chains, words, labels), ``valid`` tells the words that exist.
    """
    here = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(here), np.ones_like(here)
    for t in range(here.shape[1]):
        now = here[:, t] if t == 0 else here[:, t] * (ahead[:, t - 1] @ step)
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(here.shape[1] - 2, -1, -1):
        now = (here[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(valid[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
    return here, ahead, back


def label_shares(ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Each word's label probabilities."""
    share = ahead * back
    return share / share.sum(axis=-1, keepdims=True)


def label_changes(here: np.ndarray, ahead: np.ndarray, back: np.ndarray, valid: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one."""
    pairs = ahead[:, :-1, :, None] * np.exp(moves) * (here[:, 1:] * back[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return pairs[valid[:, 1:]].sum(axis=0)


class LanguageModel:
    """Weights of the features for each language, and of the changes between languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((BUCKETS, len(languages)), dtype=np.float32)
        self.moves = np.zeros((len(languages), len(languages)), dtype=np.float32)

    def fit(self, passages: list[str], labels: np.ndarray) -> None:
        """Maximise the likelihood of the word labels by AdaGrad.

        Two passages make one chain, so that chains with a change of language
        occur beside chains without.
        """
        rng = np.random.default_rng(3)
        fixed, grams, first, before = word_features(pa.array(passages, pa.string()))
        counts = np.diff(before)
        gram_ends = np.append(first[1:], len(grams))
        seen, moved = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(EPOCHS):
            order = rng.permutation(len(passages))
            for at in range(0, len(order), 2 * BATCH):
                own = order[at:at + 2 * BATCH]
                chain, offset = np.arange(len(own)) // 2, np.where(np.arange(len(own)) % 2, counts[np.roll(own, 1)], 0)
                words = np.concatenate([np.arange(before[i], before[i + 1]) for i in own])
                if not len(words):
                    continue
                row = np.repeat(chain, counts[own])
                column = np.concatenate([np.arange(counts[i]) + o for i, o in zip(own, offset)])
                label = np.repeat(labels[own], counts[own])
                size = gram_ends[words] - first[words]
                gram = grams[np.repeat(first[words] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
                feature = np.concatenate((fixed[words].ravel(), gram))
                owner = np.concatenate((np.repeat(np.arange(len(words)), fixed.shape[1]), np.repeat(np.arange(len(words)), size)))
                scores = np.zeros((chain[-1] + 1, column.max() + 1, len(self.languages)))
                valid = np.zeros(scores.shape[:2], dtype=bool)
                valid[row, column] = True
                scores[row, column] = np.stack([np.bincount(owner, self.weights[feature, k], len(words)) for k in range(len(self.languages))], axis=1)
                here, ahead, back = forward_backward(scores, valid, self.moves)
                changes = label_changes(here, ahead, back, valid, self.moves)
                wrong = label_shares(ahead, back)[row, column]
                wrong[np.arange(len(words)), label] -= 1
                truth = np.full(valid.shape, -1)
                truth[row, column] = label
                both = valid[:, 1:] & valid[:, :-1]
                np.subtract.at(changes, (truth[:, :-1][both], truth[:, 1:][both]), 1)
                slope = np.stack([np.bincount(feature, wrong[owner, k], BUCKETS) for k in range(len(self.languages))], axis=1) / len(own)
                slope += DECAY * self.weights
                seen += slope**2
                self.weights -= (RATE * slope / np.sqrt(seen)).astype(np.float32)
                changes /= len(own)
                moved += changes**2
                self.moves -= (RATE * changes / np.sqrt(moved)).astype(np.float32)

    def _share_parts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The text number and the language probabilities of all words in order, some chains at a time."""
        fixed, grams, first, before = word_features(texts)
        if not len(fixed) or not self.languages:
            return
        counts = np.diff(before)
        owner = np.repeat(np.arange(len(counts)), counts)
        starts = np.flatnonzero((np.arange(len(fixed)) - before[owner]) % CHAIN == 0)
        text_start, text_end = before[owner[starts]], before[owner[starts] + 1]
        ends = np.minimum(starts + CHAIN, text_end)
        low, high = np.maximum(starts - CONTEXT, text_start), np.minimum(ends + CONTEXT, text_end)
        gram_at, width = np.append(first, len(grams)), CHAIN + 2 * CONTEXT
        step = max(1, HELD // (width * len(self.languages)))
        for at in range(0, len(starts), step):
            own = slice(at, at + step)
            begin, end = low[own].min(), high[own].max()
            scores = np.add.reduceat(self.weights[grams[gram_at[begin]:gram_at[end]]], first[begin:end] - gram_at[begin], axis=0)
            for k in range(fixed.shape[1]):
                scores += self.weights[fixed[begin:end, k]]
            size = high[own] - low[own]
            chain = np.repeat(np.arange(len(size)), size)
            column = np.arange(len(chain)) - np.repeat(np.cumsum(size) - size, size)
            word = low[own][chain] + column
            table = np.zeros((len(size), width, len(self.languages)), dtype=np.float32)
            valid = np.zeros(table.shape[:2], dtype=bool)
            table[chain, column], valid[chain, column] = scores[word - begin], True
            _, ahead, back = forward_backward(table, valid, self.moves)
            core = (word >= starts[own][chain]) & (word < ends[own][chain])
            yield owner[word[core]], label_shares(ahead, back)[chain[core], column[core]]

    def word_shares(self, texts: pa.Array) -> np.ndarray:
        """Language probabilities of every word."""
        parts = [shares for _, shares in self._share_parts(texts)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        total, words = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=np.int64)
        for owner, shares in self._share_parts(texts):
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[begins]] += np.add.reduceat(shares, begins, axis=0, dtype=np.float64)
            words += np.bincount(owner, minlength=len(texts))
        found, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i in np.flatnonzero(words).tolist():
            if _has_letter(texts[i].as_py()):
                best = int(total[i].argmax())
                found[i], score[i] = self.languages[best], min(1.0, max(0.0, float(total[i, best] / words[i])))
        return found, score


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One passage of each document, from a place that a hash of the text chooses."""
    for batch in batches:
        rows = []
        for lang, key, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "key", "text"))):
            words = text.split()
            start = key % max(1, len(words) - PASSAGE_WORDS + 1)
            rows.append((lang, key, " ".join(words[start:start + PASSAGE_WORDS])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.string()))], names=["lang", "key", "passage"])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from documents with text and lang; rows without either are left out.

    At most ``PASSAGES`` documents of each language are used, chosen by a hash
    of their texts; repeated texts count once.
    """
    prepare(docs.sparkSession)
    texts = docs.where("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("key"))
    # a share of the hashes that holds about four times what is needed, so that a large language is not ranked in one task;
    # only languages with many texts have one, so the table is small, and texts are sampled where they are read
    share = texts.groupBy("lang").agg((4 * PASSAGES / F.approx_count_distinct("key")).alias("share")).where("share < 1")
    wanted = F.pmod("key", F.lit(1 << 20)) < F.coalesce("share", F.lit(1.0)) * (1 << 20)
    rows = (texts.join(F.broadcast(share), "lang", "left").where(wanted).select("lang", "text", "key")
            .mapInArrow(_passages, "lang string, key long, passage string"))
    order = Window.partitionBy("lang").orderBy("key", "passage")
    found = rows.withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= PASSAGES).select("lang", "key", "passage").distinct()
    sample = found.toPandas().sort_values(["lang", "key", "passage"])
    languages = sorted(sample.lang.unique())
    model = LanguageModel(languages)
    if len(languages):
        model.fit(sample.passage.tolist(), np.searchsorted(languages, sample.lang.to_numpy(dtype=str)))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; score is the mean probability over all words.

    Null texts and texts without a letter get ``und`` and 0. Only doc_id and text are read.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found, score = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang_pred": pa.array(found, pa.string()), "score": score})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; one third of the documents is left out of learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(3, 1)))
    return identify_languages(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
