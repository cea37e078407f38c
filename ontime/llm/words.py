"""Whole-batch word splitting and hashing for Arrow text columns.

A word is a run of characters other than the six ASCII white-space
characters. Texts are split by Arrow, and a word is hashed once per batch,
however often it occurs, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: The same definition of a word for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and the offsets at which each row's words begin.

    Row ``i`` has the words ``offsets[i]:offsets[i + 1]``; a NULL text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(words), 0)
    kept = real.to_numpy(zero_copy_only=False)
    counts = np.bincount(rows[kept], minlength=len(texts))
    return words.filter(real), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal on every machine and in every run."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashed[coded.indices.to_numpy(zero_copy_only=False)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that their order is as good as random."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words that begin at each position of one word sequence."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return out
