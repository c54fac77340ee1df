"""SentencePiece encoding and decoding on the tokenizers library.

The model file's protobuf is parsed on the driver and shipped to the tasks,
which rebuild it there: its normaliser, the space marker, unigram scores or the
merges that piece scores imply, and byte fallback. A task encodes each distinct
word of a block once, in a multithreaded batch, and puts the ids together per
text. Every text is also encoded by the sentencepiece library itself, whose ids
are taken where they differ.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Regex, Tokenizer, models, normalizers

from kestrel.llm.byte_text import add_text_columns, span_hashes, text_bytes
from kestrel.session import read_table

#: The character that stands for a space in pieces.
MARK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """A SentencePiece model rebuilt from the bytes of its file."""

    def __init__(self, content: bytes, threads: int = 1):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        proto = model_format.ModelProto.FromString(content)
        self.original = SentencePieceProcessor(model_proto=content)
        self.rules = proto.normalizer_spec
        pieces = list(proto.pieces)
        unknown = next(i for i, p in enumerate(pieces) if p.type == _UNKNOWN)
        fallback = proto.trainer_spec.byte_fallback
        if proto.trainer_spec.model_type == _BPE:
            backend = models.BPE({p.piece: i for i, p in enumerate(pieces)}, _merges(pieces),
                                 unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
        elif proto.trainer_spec.model_type == _UNIGRAM:
            backend = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
        else:
            raise ValueError("only unigram and byte-pair SentencePiece models are supported")
        steps = [normalizers.Precompiled(self.rules.precompiled_charsmap)] if self.rules.precompiled_charsmap else []
        if self.rules.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.normaliser = normalizers.Sequence(steps) if steps else None
        self.tokenizer = Tokenizer(backend)
        self.tokenizer.normalizer = normalizers.Replace(" ", MARK)
        # A text may be cut before a space unless some piece holds a space after another character.
        self.cuts = not any(MARK in p.piece.lstrip(MARK) for p in pieces if p.type in (_NORMAL, _USER))
        marked = [p.piece.startswith(MARK) for p in pieces]
        self.begins, self.solid = np.array(marked), np.array([bool(p.piece.strip(MARK)) for p in pieces])
        written = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b"" if p.type == _CONTROL
                   else " ⁇ ".encode() if p.type == _UNKNOWN else p.piece.replace(MARK, " ").encode() for p in pieces]
        self.lengths = np.array([len(w) for w in written], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(written), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the offset where each text's begin."""
        if self.normaliser:
            texts = pa.array([self.normaliser.normalize_str(t) for t in texts.to_pylist()], pa.string())
        if self.rules.add_dummy_prefix:
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut, whole = np.zeros(len(data) + 1, bool), np.full(len(data), not self.cuts)
        cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        for i in np.flatnonzero(pc.match_substring(texts, MARK).to_numpy(zero_copy_only=False)):
            whole[offsets[i]:offsets[i + 1]] = True  # a written marker joins the spaces around it
        cut[:-1][whole] = False
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        _, at, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        # Words that begin with a space and end without one can be encoded side by side.
        plain = (data[starts[at]] == 32) & (data[ends[at] - 1] != 32) & ~whole[starts[at]]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        flat, counts = self._encode_words(data, starts[at][order], ends[at][order], int(plain.sum()))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        word = place[word]
        sums = np.zeros(len(word) + 1, np.int64)
        np.cumsum(counts[word], out=sums[1:])
        return _gather(flat, (np.cumsum(counts) - counts)[word], counts[word]), sums[np.searchsorted(starts, offsets)]

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                      plain: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has; the first ``plain`` words are encoded as joined texts."""
        joined = data.tobytes()
        words = [joined[s:e] for s, e in zip(starts.tolist(), ends.tolist())]
        texts = [b"".join(words[i:min(i + 4096, plain)]).decode() for i in range(0, plain, 4096)]
        found = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(
            texts + [w.decode() for w in words[plain:]], add_special_tokens=False)]
        first = np.concatenate([*found[:len(texts)], np.zeros(0, np.int32)])
        begins = self.begins[first]
        begins[1:] &= self.solid[first[:-1]]
        edges = np.append(np.flatnonzero(begins), len(first))
        counts = np.concatenate([np.diff(edges), [len(ids) for ids in found[len(texts):]]]).astype(np.int64)
        return np.concatenate([first, *found[len(texts):]]), counts

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of id sequences; bytes that form no character become the replacement character."""
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(self.lengths[ids], out=ends[1:])
        data = _gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()
        skip = int(self.rules.add_dummy_prefix)
        return pa.array([(data[s:e][skip:] if data[s:s + 1] == b" " else data[s:e]).decode(errors="replace")
                         for s, e in zip(ends[offsets[:-1]].tolist(), ends[offsets[1:]].tolist())], pa.string())

    def verified(self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and offsets, with those of the sentencepiece library where they differ, and which texts do."""
        ours, corrected = [ids[s:e] for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist())], np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            theirs = self.original.encode(text.as_py(), num_threads=1)
            if not np.array_equal(theirs, ours[i]):
                ours[i], corrected[i] = np.array(theirs, np.int32), True
        if corrected.any():
            ids, offsets = np.concatenate(ours), np.append(0, np.cumsum([len(part) for part in ours]))
        return ids, offsets, corrected


def _merges(pieces: list) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best score first."""
    scores = {p.piece: (-p.score, i) for i, p in enumerate(pieces) if p.type in (_NORMAL, _USER)}
    ways = [(scores[piece][0], scores[piece[:i]][1], scores[piece[i:]][1], piece[:i], piece[i:])
            for piece in scores for i in range(1, len(piece)) if piece[:i] in scores and piece[i:] in scores]
    return [way[3:] for way in sorted(ways)]


def _gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Join the slices of ``flat`` given by starts and counts."""
    before = np.cumsum(counts) - counts
    return flat[np.repeat(starts - before, counts) + np.arange(int(counts.sum()))]


@lru_cache(maxsize=2)
def load_model(content: bytes, threads: int = 1) -> PieceModel:
    """The rebuilt model, kept for the next blocks of the same worker."""
    return PieceModel(content, threads)


def encode_texts(documents: DataFrame, model_path: str, drop_text: bool = False) -> DataFrame:
    """Add ``n_tokens``, ``ids``, ``restored`` and ``corrected`` to every document.

    ``restored`` says that decoding gives back the text, and ``corrected`` that the
    rebuilt tokenizer differed from the sentencepiece library, whose ids were taken.

    Null and empty texts have no ids. Texts with a written space marker come
    back with a space in its place, so they are not ``restored``.
    """
    with open(model_path, "rb") as file:
        content = file.read()
    threads = int(documents.sparkSession.conf.get("spark.task.cpus", "1"))

    def encode(texts: pa.Array) -> list:
        model = load_model(content, threads)
        ids, offsets = model.encode(texts)
        ids, offsets, corrected = model.verified(texts, ids, offsets)
        restored = pc.equal(model.decode(ids, offsets), texts.cast(pa.string()))
        return [np.diff(offsets), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)), restored, corrected]

    return add_text_columns(documents, "text", "n_tokens long, ids array<int>, restored boolean, corrected boolean", encode, drop_text,
                            block_bytes=4 << 20)  # larger blocks share more words


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace the column ``ids`` by ``text``, the decoded text (null ids become null)."""
    with open(model_path, "rb") as file:
        content = file.read()
    kept = [c for c in encoded.columns if c not in ("ids", "text")]

    def run(batches):
        for batch in batches:
            ids = batch.column(len(kept))
            lists = pc.fill_null(ids, pa.scalar([], ids.type))
            offsets = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
            text = load_model(content).decode(lists.flatten().to_numpy(zero_copy_only=False), offsets)
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(kept)] + [pc.if_else(ids.is_valid(), text, None)], [*kept, "text"])

    schema = encoded.select(*kept).schema.add("text", "string")
    return encoded.select(*kept, "ids").mapInArrow(run, schema)


def default_model() -> str:
    """The byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), default_model(), drop_text=True)
