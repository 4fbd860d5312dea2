"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes other than space and \\x09-\\x0D, with A-Z in
lower case. A whole batch is hashed with array operations, without a Python
loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time; one longer text is taken alone.
SLICE_BYTES = 4 << 20
#: Spans that are hashed at a time; their bytes take many times their size meanwhile.
SPANS_AT_A_TIME = 1 << 15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
#: Bytes between words of letters: all of ASCII but A-Z and a-z. Bytes of other characters count as letters.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False
#: Bytes between words of letters and digits.
_NOT_TERMS = NOT_LETTERS.copy()
_NOT_TERMS[48:58] = False
#: What the first two bytes say of a character of three or four: a letter, a punctuation mark, or a word of its own.
_MARK, _ALONE = 1, 2
_WIDE = np.zeros((256, 256), dtype=np.uint8)
_WIDE[0xE2, 0x80:0x82] = _MARK  # general punctuation
_WIDE[0xE3, 0x80] = _MARK  # ideographic punctuation
_WIDE[0xE0, 0xB8:0xBC] = _ALONE  # Thai and Lao
_WIDE[0xE1, 0x80:0x83] = _ALONE  # Burmese
_WIDE[0xE1, 0x9E:0xA0] = _ALONE  # Khmer
_WIDE[0xE3, 0x81:0x84] = _ALONE  # Japanese syllables
_WIDE[0xEF, 0xBC] = _ALONE  # full-width digits, capitals and marks
_WIDE[0xE3, 0x90:] = _ALONE  # Chinese characters, with the next two lines
_WIDE[0xE4:0xEA] = _ALONE
_WIDE[0xF0, 0xA0:0xB4] = _ALONE
_CODES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a few MB of text each, nulls read as empty texts."""
    texts = batch.column(column)
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    part = (np.cumsum(lengths) - lengths) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins, with the end as last entry."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(raw: np.ndarray, at: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and length of each word, and the number of words before each text; ``gaps`` tells the bytes between words."""
    return _runs(~gaps[raw], at, np.zeros(0, dtype=np.int64))


def term_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_spans``, for words of letters and digits, where every character of a script without spaces is a word."""
    word = ~_NOT_TERMS[raw]
    wide = np.flatnonzero(raw >= 0xE0)
    kind = _WIDE[raw[wide], raw[wide + 1]]
    marks = wide[kind == _MARK]
    for step in range(3):
        word[marks + step] = False
    alone = wide[kind == _ALONE]
    ends = alone + 3 + (raw[alone] >= 0xF0)
    return _runs(word, at, np.concatenate((alone, ends[ends < len(raw)])))


def _runs(word: np.ndarray, at: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of ``word`` bytes, which texts and ``cuts`` divide."""
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = at[(at > 0) & (at < len(word))]
    begins[inner] |= word[inner]
    begins[cuts] |= word[cuts]
    starts = np.flatnonzero(begins)
    # a word's length is the number of its word bytes, counted up to the next start
    lengths = np.add.reduceat(word, starts, dtype=np.int64) if len(starts) else starts
    return starts, lengths, np.searchsorted(starts, at)


def span_hashes(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, with A-Z taken in lower case."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    hashes = np.empty(len(starts), dtype=np.uint64)
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
        for at in range(0, len(starts), SPANS_AT_A_TIME):
            begins, sizes = starts[at:at + SPANS_AT_A_TIME], lengths[at:at + SPANS_AT_A_TIME]
            first = np.cumsum(sizes) - sizes
            place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
            code = _CODES[LOWER[raw[np.repeat(begins, sizes) + place]]]
            hashes[at:at + SPANS_AT_A_TIME] = mix(np.add.reduceat(code * powers[place], first) + sizes.astype(np.uint64))
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words before each text."""
    raw, at = text_bytes(texts)
    starts, lengths, before = word_spans(raw, at)
    return span_hashes(raw, starts, lengths), before


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, and where each text's set begins.

    A text with fewer words than ``width`` has its whole sequence as its only
    shingle; a text without words has an empty set.
    """
    words, before = word_hashes(texts)
    sets, at = [], [0]
    with np.errstate(over="ignore"):
        weights = mix(np.arange(1, width + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
        runs = max(0, len(words) - width + 1)
        rolled = np.zeros(runs, dtype=np.uint64)
        for k in range(width):
            rolled += words[k:k + runs] * weights[k]
        rolled = mix(rolled)
        for start, end in zip(before.tolist(), before[1:].tolist()):
            if end - start >= width:
                own = np.sort(rolled[start:end - width + 1])
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif end > start:
                own = mix((words[start:end] * weights[:end - start]).sum(keepdims=True) + np.uint64(end - start))
            else:
                own = words[:0]
            sets.append(own)
            at.append(at[-1] + len(own))
    return (np.concatenate(sets) if sets else words[:0]), np.array(at)
