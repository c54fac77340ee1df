"""Secret scans: fixed patterns, and a battery of randomness tests for the rest.

Three patterns find assignments to secret-like names, access keys and long hex
strings. Every other long run of encoding characters is tested, as are its parts
between separators, since a name or a path often stands right before a secret.
The longest ones that pass are reported: a string passes if it looks like uniform draws from its encoding's alphabet (chi-squared,
runs and serial-correlation tests all pass) and unlike written words (it
changes between lower case, upper case and digits too often). The second
question is put to all candidates of a document at once, and answered under a
bound on the share of false discoveries in which longer strings weigh more.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.byte_text import add_text_columns, text_bytes, token_spans
from kestrel.session import read_table

#: Kinds of spans, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
#: Shortest run of encoding characters that the tests look at.
MIN_RANDOM = 20
#: A randomness test fails below this probability.
FAILS_BELOW = 0.001
#: Accepted share of false discoveries among a document's findings.
FALSE_SHARE = 0.001
#: Share of neighbours in ordinary identifiers and words that change their character class.
WRITTEN_CHANGES = 0.12
#: What replaces a secret in cleaned text.
MASK = b"[SECRET]"

_ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
_ENCODINGS = (b"0123456789abcdef", b"0123456789ABCDEF", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              b"0123456789abcdefghijklmnopqrstuvwxyz", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
              b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
              b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/",
              b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_")
# What can be a string of its own within a run: either pair of signs may belong to the encoding or separate.
_PARTS = [re.compile(p) for p in (rb"[^=]+", rb"[^=/+]+", rb"[^=_-]+", rb"[^=/+_-]+")]

# Encoding characters are 1, all others 0.
_ENCODED = np.zeros(256, np.uint8)
_ENCODED[list(b"+/_=-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = 1
# Digits 0, upper case 1, lower case 2, signs 3.
_CASE = np.full(256, 3, np.uint8)
_CASE[48:58], _CASE[65:91], _CASE[97:123] = 0, 1, 2


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def looks_uniform(text: bytes) -> bool:
    """Whether a string passes for independent uniform draws from its encoding's alphabet.

    The encoding is the smallest alphabet that holds every character; padding
    is left out. Strings of no known encoding fail.
    """
    text = text.rstrip(b"=")
    alphabet = next((a for a in _ENCODINGS if not text.translate(None, a)), None)
    if alphabet is None or len(text) < 2:
        return False
    n, k = len(text), len(alphabet)
    codes = np.array([alphabet.index(c) for c in text], float)
    counts = np.bincount(codes.astype(int), minlength=k)
    chi = ((counts - n / k) ** 2).sum() * k / n
    if _upper_tail((chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)) < FAILS_BELOW:
        return False
    high = codes >= k / 2
    above = int(high.sum())
    below = n - above
    if not above or not below:
        return False
    runs, expected = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * above * below / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    if 2 * _upper_tail(abs(runs - expected) / spread) < FAILS_BELOW:
        return False
    centred = codes - codes.mean()
    serial = (centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9)
    return 2 * _upper_tail(abs(serial) * math.sqrt(n)) >= FAILS_BELOW


def written_probability(changes: int, length: int) -> float:
    """Chance that a written word or identifier of this length changes its character class so often."""
    n, p = length - 1, WRITTEN_CHANGES
    log = math.lgamma(n + 1)
    return min(1.0, sum(math.exp(log - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                                 + i * math.log(p) + (n - i) * math.log(1 - p)) for i in range(changes, n + 1)))


def discoveries(tests: list[tuple[float, int]]) -> list[bool]:
    """Step-up control of the false-discovery share over (probability, length) pairs.

    Each probability is divided by the string's length relative to the mean.
    """
    mean = sum(n for _, n in tests) / max(len(tests), 1)
    weighted = [p * mean / n for p, n in tests]
    limit = 0.0
    for rank, p in enumerate(sorted(weighted), 1):
        if p <= FALSE_SHARE * rank / len(tests):
            limit = p
    return [p <= limit and limit > 0 for p in weighted]


def _parts(run: bytes) -> set[tuple[int, int]]:
    """Start and end of all parts of a run that are long enough to test; padding belongs to the last one."""
    unpadded = len(run.rstrip(b"="))
    spans = {(m.start(), len(run) if m.end() == unpadded else m.end()) for p in _PARTS for m in p.finditer(run, 0, unpadded)}
    return {(s, e) for s, e in spans if e - s >= MIN_RANDOM}


class Stretches:
    """Parts of a text that are taken, apart from each other and in order."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def overlap(self, start: int, end: int) -> bool:
        """Whether any of them shares a place with ``start`` to ``end``."""
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end

    def add(self, start: int, end: int) -> None:
        """Take another part, joined with those that it touches."""
        first, last = bisect_left(self.ends, start), bisect_right(self.starts, end)
        if first < last:
            start, end = min(start, self.starts[first]), max(end, self.ends[last - 1])
        self.starts[first:last], self.ends[first:last] = [start], [end]


def scan(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
    """For each text, its (start, kind index, end) spans in bytes, sorted."""
    data, offsets = text_bytes(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    taken: defaultdict[int, Stretches] = defaultdict(Stretches)
    assigns = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data == 58) | (data == 61), out=assigns[1:])
    for i in np.flatnonzero(assigns[offsets[1:]] > assigns[offsets[:-1]]):
        text = data[offsets[i]:offsets[i + 1]].tobytes()
        found[i] += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        for start, _, end in found[i]:
            taken[i].add(start, end)
    starts, ends, first = token_spans(data, offsets, _ENCODED)
    cases = _CASE[data]
    changes = np.zeros(len(data) + 1, np.int64)
    np.cumsum(cases[1:] != cases[:-1], out=changes[1:-1])
    long = np.flatnonzero(ends - starts >= MIN_RANDOM)
    tests: dict[int, list[tuple[float, int, int, int]]] = {}
    for j, i in zip(long, np.searchsorted(first, long, side="right") - 1):
        start, end = int(starts[j]), int(ends[j])
        run, at = data[start:end].tobytes(), start - int(offsets[i])
        fixed = [(at + m.start(), 1, at + m.end()) for m in _ACCESS.finditer(run) if m.end() - m.start() >= 20]
        fixed += [(at + m.start(), 2, at + m.end()) for m in _HEX.finditer(run) if m.end() - m.start() >= 24]
        found[i] += fixed
        for s, _, e in fixed:
            taken[i].add(s, e)
        if changes[end - 1] - changes[start] <= 2:
            continue
        for s, e in sorted(_parts(run)):
            switched = int(changes[start + e - 1] - changes[start + s])
            if switched > 2 and not taken[i].overlap(at + s, at + e):
                tests.setdefault(i, []).append((written_probability(switched, e - s), e - s, at + s, start + s))
    for i, candidates in tests.items():
        new = [c[1:] for c, new in zip(candidates, discoveries([c[:2] for c in candidates])) if new]
        for n, at, start in sorted(new, key=lambda c: (-c[0], c[1])):
            if not taken[i].overlap(at, at + n) and looks_uniform(data[start:start + n].tobytes()):
                found[i].append((at, 3, at + n))
                taken[i].add(at, at + n)
    return [sorted(spans) for spans in found]


def find_secrets(documents: DataFrame, drop_text: bool = False) -> DataFrame:
    """Add the secrets of every text: counts, a digest of the pattern spans, and all spans.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, sorted by
    start and kind; ``base_sha256`` is the digest of the same list without the
    spans that only the randomness tests found. Null and empty texts hold none.
    """
    def columns(texts: pa.Array) -> list:
        data, offsets = text_bytes(texts)
        points = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=points[1:])
        counts, digests, lists = np.zeros((4, len(texts)), np.int64), [], []
        none = hashlib.sha256(b"").hexdigest()
        for i, spans in enumerate(scan(texts)):
            if not spans:
                digests.append(none)
                lists.append("")
                continue
            zero = points[offsets[i]]
            named = [(k, f"{KINDS[k]}:{points[offsets[i] + s] - zero}:{points[offsets[i] + e] - zero}") for s, k, e in spans]
            for k, _ in named:
                counts[k, i] += 1
            digests.append(hashlib.sha256(",".join(x for k, x in named if k < 3).encode()).hexdigest())
            lists.append(",".join(x for _, x in named))
        return [*counts[:3], digests, lists, counts[3]]

    return add_text_columns(documents, "text", "n_assign long, n_access long, n_hex long, base_sha256 string, "
                                               "spans string, n_random long", columns, drop_text)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by a mask; a null text stays null, all other columns stay as they are."""
    def masked(texts: pa.Array) -> list:
        out = texts.to_pylist()
        for i, spans in enumerate(scan(texts)):
            if spans:
                text, parts, done = out[i].encode(), [], 0
                for start, _, end in spans:
                    if start >= done:
                        parts += [text[done:start], MASK]
                    done = max(done, end)
                out[i] = b"".join([*parts, text[done:]]).decode()
        return [pa.array(out, pa.string())]

    return add_text_columns(documents, "text", "text string", masked)


def secret_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document."""
    return find_secrets(read_table(spark, root, "documents").select("doc_id", "text"), drop_text=True)
