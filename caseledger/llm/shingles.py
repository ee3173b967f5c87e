"""Sets of hashed word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Words in a shingle.
WORDS = 5


def text_slices(texts: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """First row and texts of consecutive slices of about ``size`` bytes; null becomes empty."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, and each text's first place among them (one more at the end).

    Words are separated by ASCII white space; A-Z count as lower case.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten()
    present = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(present)])
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    starts = before[np.concatenate([[0], np.cumsum(lengths)])]
    coded = words.filter(pa.array(present)).dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64), starts


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``WORDS`` words in a row.

    A text of fewer words has one shingle of all its words; one without words,
    or null, has none.
    """
    for _, part in text_slices(texts):
        words, starts = word_hashes(part)
        ends = np.repeat(starts[1:], np.diff(starts))
        place = np.arange(len(words))
        padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
        value = np.zeros(len(words), np.uint64)
        for k in range(WORDS):
            mixed = (value ^ padded[k : k + len(words)]) * np.uint64(0x9E3779B97F4A7C15)
            value = np.where(place + k < ends, mixed ^ (mixed >> np.uint64(29)), value)
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            yield np.unique(value[start : max(min(start + 1, end), end - WORDS + 1)])
