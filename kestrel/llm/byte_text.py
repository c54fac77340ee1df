"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Operators that must touch every byte of a corpus run inside ``mapInArrow``.
The helpers here cut a batch into blocks of bounded size, find tokens by a
byte-class table, and hash every token with a handful of numpy passes, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Text bytes handled at once; a longer document makes a block of its own.
BLOCK_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: 0 for a space or one of the control characters 9 to 13, 1 for every other byte.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = 0


def add_text_columns(df: DataFrame, text: str, schema: str,
                     compute: Callable[[pa.Array], list], drop_text: bool = False,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the columns of ``schema``, computed from blocks of a text column.

    ``compute`` takes a block of texts, with null as empty, and returns one
    array per column. A new column replaces one of the same name; one that
    replaces the text itself stays null where the text is null.
    """
    added = _parse_datatype_string(schema)
    others = [f for f in df.schema if f.name not in added.names and f.name != text]
    same = [] if drop_text or text in added.names else [df.schema[text]]
    kept = others + same

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, block_bytes):
                original = part.column(len(others))
                values = [v if isinstance(v, pa.Array) else pa.array(v) for v in compute(pc.fill_null(original, ""))]
                if text in added.names:
                    at = added.names.index(text)
                    values[at] = pc.if_else(original.is_valid(), values[at], None)
                yield pa.RecordBatch.from_arrays(part.columns[:len(kept)] + values, [f.name for f in kept] + added.names)

    out = df.select(*(F.col(f"`{f.name}`") for f in others), F.col(f"`{text}`")).mapInArrow(
        run, StructType([StructField(f.name, f.dataType) for f in kept] + added.fields))
    order = [c for c in df.columns if c in out.columns]
    return out.select(*(F.col(f"`{c}`") for c in order + [c for c in added.names if c not in order]))


def blocks(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch whose last column is text into row ranges of bounded text size."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of non-null texts, and the offset where each begins (and the last ends)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    joined = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return joined, offsets - offsets[0]


def token_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all tokens, and the index of each text's first token.

    A token is a longest run of bytes of one class other than 0, within one text.
    """
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    if len(data) == 0:
        return edges[:0], edges[:0], np.zeros(len(offsets), np.int64)
    inside = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return starts, ends, np.searchsorted(starts, offsets)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown as needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", _ODD), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: differences of prefix sums of a polynomial, shifted to position 0."""
    up, down = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(tokens: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` tokens within a text, and the text of each.

    A text of fewer tokens, but not none, gives its whole sequence as one.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(counts)), runs)
    begin = first[:-1][owner] + np.arange(len(owner)) - (np.cumsum(runs) - runs)[owner]
    length = np.minimum(counts[owner], size)
    h = length.astype(np.uint64)
    for k in range(size):
        inside = k < length
        at = np.minimum(begin + k, max(len(tokens) - 1, 0))
        h = np.where(inside, mix(h * np.uint64(_ODD) + tokens[at]), h) if len(tokens) else h
    return h, owner
