"""Vectorised word splitting and hashing over the byte buffers of Arrow string columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Nulls are read as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Block(NamedTuple):
    """Some consecutive texts: ``rows`` in the column, their bytes and each text's first byte (plus the end)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into runs of whole texts of about ``block_bytes`` bytes; a longer text is its own block."""
    pa.default_memory_pool().release_unused()  # what earlier batches took; Spark keeps its Python workers
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1)
        yield Block(slice(start, end), data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, kind: str = "up") -> np.ndarray:
    """The first ``n`` powers of the hash base modulo 2**64, or of its inverse for ``kind="down"``."""
    if len(_powers[kind]) < n:
        base = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        base[0] = 1
        _powers[kind] = np.multiply.accumulate(base)
    return _powers[kind][:n]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a sequence of non-zero codes; ``span_hashes`` reads any span of it."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of the sequence behind ``prefix``, the same wherever the span stands."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix), "down")[starts])


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word, and for each text the number of its first word (plus the end)."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[block.data]
    edge = np.zeros(len(block.data) + 1, bool)
    edge[block.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word in order, and for each text the number of its first word (plus the end)."""
    starts, ends, first = word_spans(block)
    prefix = prefix_hashes(LOWER[block.data].astype(np.uint64) + np.uint64(1))
    return span_hashes(prefix, starts, ends), first
