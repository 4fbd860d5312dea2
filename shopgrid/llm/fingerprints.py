"""Homomorphic multiset fingerprints of documents.

A fingerprint is a sum of vectors, one for each paragraph, in lanes that wrap
around at a power of two. The order of the paragraphs does not matter, and a
paragraph can be added to or taken from a fingerprint without the rest of the
text. Four 64-bit lanes come from a cryptographic hash of the paragraph and tell
equal multisets apart from unequal ones. 256 16-bit lanes hold a signed count of
the paragraph's different neighbouring word pairs; their cosine estimates how much
of their wording two documents share.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shopgrid.llm.tables import prepare
from shopgrid.llm.words import mix, span_hashes, text_bytes, text_slices, word_spans

EQUAL_LANES, LIKENESS_LANES = 4, 256
#: Longer words, as in scripts without spaces, count as several words of this many bytes.
WORD_BYTES = 16
_WIDTH = 8 * EQUAL_LANES + 2 * LIKENESS_LANES


def _equal_lanes(text: str) -> np.ndarray:
    digests = b"".join(blake2b(p.encode(errors="surrogatepass"), digest_size=8 * EQUAL_LANES).digest() for p in text.split("\n") if p)
    return np.frombuffer(digests, dtype="<u8").reshape(-1, EQUAL_LANES).sum(axis=0, dtype=np.uint64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, long ones cut up, and the number of words before each text."""
    raw, at = text_bytes(texts)
    starts, lengths, _ = word_spans(raw, at)
    parts = -(-lengths // WORD_BYTES)
    shift = WORD_BYTES * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    starts, lengths = np.repeat(starts, parts) + shift, np.minimum(np.repeat(lengths, parts) - shift, WORD_BYTES)
    return span_hashes(raw, starts, lengths), np.searchsorted(starts, at)


def _likeness_lanes(texts: pa.Array) -> np.ndarray:
    """Signed counts of each text's word pairs, each pair once in a paragraph; a paragraph's first word pairs with its beginning."""
    paragraphs = pc.split_pattern(texts, "\n")
    words, before = _words(paragraphs.flatten())
    previous = np.concatenate((np.zeros(1, np.uint64), words[:-1])) if len(words) else words
    previous[before[:-1][np.diff(before) > 0]] = 0
    with np.errstate(over="ignore"):
        pairs = mix(words + previous * np.uint64(0x9E3779B97F4A7C15))
        paragraph = np.repeat(np.arange(len(before) - 1), np.diff(before))
        _, once = np.unique(mix(pairs + paragraph.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)), return_index=True)
    ends = before[np.asarray(paragraphs.offsets) - paragraphs.offsets[0].as_py()]
    pairs, owner = pairs[once], np.repeat(np.arange(len(texts)), np.diff(ends))[once]
    lane = (pairs % np.uint64(LIKENESS_LANES)).astype(np.int64)
    sign = np.where(pairs >> np.uint64(63), 1.0, -1.0)
    sums = np.bincount(owner * LIKENESS_LANES + lane, sign, len(texts) * LIKENESS_LANES)
    return sums.astype(np.int64).astype("<u2").reshape(-1, LIKENESS_LANES)


def text_fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text as lower-case hex; null and empty texts give zeros."""
    found = []
    for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
        own = pc.fill_null(part.column("text").cast(pa.large_string()), "")
        found += [(_equal_lanes(t).astype("<u8").tobytes() + lanes.tobytes()).hex() for t, lanes in zip(own.to_pylist(), _likeness_lanes(own))]
    return pa.array(found, pa.string())


def _lanes(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints.to_pylist())), dtype=np.uint8).reshape(-1, _WIDTH)
    return raw[:, :8 * EQUAL_LANES].copy().view("<u8"), raw[:, 8 * EQUAL_LANES:].copy().view("<u2")


def combined(a: pa.Array, b: pa.Array, sign: int = 1) -> pa.Array:
    """Fingerprints of a's paragraphs together with b's, or with ``sign`` -1 of a's without b's."""
    (a64, a16), (b64, b16) = _lanes(a), _lanes(b)
    with np.errstate(over="ignore"):
        wide, narrow = (a64 + b64, a16 + b16) if sign > 0 else (a64 - b64, a16 - b16)
    return pa.array([(x.tobytes() + y.tobytes()).hex() for x, y in zip(wide, narrow)], pa.string())


def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """1 for equal fingerprints, else the cosine of their word-pair counts, from 0 to below 1."""
    (a64, a16), (b64, b16) = _lanes(a), _lanes(b)
    x, y = a16.view("<i2").astype(float), b16.view("<i2").astype(float)
    size = np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
    cosine = np.clip((x * y).sum(axis=1) / np.where(size > 0, size, 1), 0, 0.999999)
    return pa.array(np.where((a64 == b64).all(axis=1), 1.0, cosine))


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column form of :func:`text_fingerprints`."""
    return text_fingerprints(texts)


@F.arrow_udf(StringType())
def with_paragraphs(fingerprints: pa.Array, added: pa.Array) -> pa.Array:
    """Fingerprint after inserting the paragraphs of the text ``added``."""
    return combined(fingerprints, text_fingerprints(added))


@F.arrow_udf(StringType())
def without_paragraphs(fingerprints: pa.Array, removed: pa.Array) -> pa.Array:
    """Fingerprint after deleting the paragraphs of the text ``removed``."""
    return combined(fingerprints, text_fingerprints(removed), -1)


@F.arrow_udf(DoubleType())
def fingerprint_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column form of :func:`likeness`."""
    return likeness(a, b)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``docs`` has doc_id, text, edited_text and next_text (another document's
    text); nulls count as empty texts. Returns a row for each row of ``docs``:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next.
    """
    prepare(docs.sparkSession)
    text, edited = (F.coalesce(c, F.lit("")) for c in ("text", "edited_text"))
    marked = docs.select(
        "doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"), fingerprint("edited_text").alias("edited_fingerprint"), fingerprint("next_text").alias("next_fingerprint"))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprint_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next"))
