"""Hashed character n-grams of whole texts, in buffers of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Zeros between texts, so that no n-gram of up to this length plus one spans two.
GAP = 7


def character_buffers(texts: Iterable[str | None], characters: int = 1_000_000, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-case code points of many texts in a row, and the row each belongs to.

    A text longer than a buffer continues in the next one with an overlap of
    ``GAP`` characters, so no n-gram is lost.  Null is an empty text.
    """
    parts: list[str] = []
    owners: list[int] = []
    size = 0
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, max(1, len(text) - GAP), characters):
            if size + len(text) - at > characters and parts or len(parts) >= rows:
                yield _joined(parts, owners)
                parts, owners, size = [], [], 0
            parts.append(text[at : at + characters + GAP])
            owners.append(row)
            size += len(parts[-1])
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    gap = "\0" * GAP
    codes = np.frombuffer((gap.join(parts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.repeat(np.array(owners), [len(p) + GAP for p in parts])


def ngram_buckets(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The hash bucket (0 to 2**bits - 1) of the n-gram that starts at each place."""
    last = len(codes) - n + 1
    value = np.full(last, n, np.uint32)
    for i in range(n):
        value = value * np.uint32(0x01000193) ^ codes[i : i + last]
    value ^= value >> np.uint32(15)
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
