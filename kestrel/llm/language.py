"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word forwards and backwards and labels every byte with
language probabilities; a document's probabilities are the mean over all bytes
of all its words. Weights are learned in numpy by backpropagation through time
on words of a bounded sample of documents. States start anew at every word, so
a word that occurs often in a block of texts is read once and counted as often
as it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.byte_text import LOWER, add_text_columns, span_hashes, text_bytes, token_spans
from kestrel.llm.quality import id_fold
from kestrel.session import read_table, saved

#: Documents of each language learned from at most.
MAX_DOCUMENTS = 300
#: Words drawn from these documents, evenly over the languages.
TRAINING_WORDS = 32_000
#: Bytes that the network reads in one go; longer words are read in sections.
SECTION = 24
#: Size of a state in either direction.
STATE = 12
#: What a text without any letter gets.
UNKNOWN = "und"

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteNetwork:
    """Two gated recurrent layers, one for each reading direction, and a softmax over languages."""

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        sizes = {"in0": (256, 3 * STATE), "in1": (256, 3 * STATE), "state0": (STATE, 3 * STATE),
                 "state1": (STATE, 3 * STATE), "out": (2 * STATE, len(languages))}
        self.weights = {k: (random.standard_normal(s) * 0.3).astype(np.float32) for k, s in sizes.items()}
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _read(self, way: int, words: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States after each byte of equally long words; ``steps`` collects what training needs."""
        inputs, recurrent = self.weights[f"in{way}"], self.weights[f"state{way}"]
        states = np.empty((words.shape[1], len(words), STATE), np.float32)
        state = np.zeros((len(words), STATE), np.float32)
        for t in range(words.shape[1])[::-1 if way else 1]:
            given, own = inputs[words[:, t]], state @ recurrent
            gates = _sigmoid(given[:, :2 * STATE] + own[:, :2 * STATE])
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(given[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
            if steps is not None:
                steps.append((t, state, keep, reset, new, own[:, 2 * STATE:]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        """Language probabilities at every byte: (byte, word, language)."""
        states = np.concatenate([self._read(0, words), self._read(1, words)], axis=2)
        return self._softmax(states)

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, back through time."""
        steps: tuple[list, list] = ([], [])
        states = np.concatenate([self._read(way, words, steps[way]) for way in (0, 1)], axis=2)
        wrong = self._softmax(states)
        wrong[:, np.arange(len(words)), labels] -= 1
        wrong /= words.size
        grads = {"out": np.einsum("tbs,tbk->sk", states, wrong), "bias": wrong.sum((0, 1))}
        above = wrong @ self.weights["out"].T
        for way in (0, 1):
            recurrent = self.weights[f"state{way}"]
            inputs, weights = np.zeros((256, 3 * STATE), np.float32), np.zeros_like(recurrent)
            down = np.zeros((len(words), STATE), np.float32)
            for t, before, keep, reset, new, own in reversed(steps[way]):
                down = down + above[t][:, way * STATE:(way + 1) * STATE]
                fresh = down * (1 - keep) * (1 - new * new)
                given = np.concatenate([down * (before - new) * keep * (1 - keep),
                                        fresh * own * reset * (1 - reset), fresh], axis=1)
                through = given.copy()
                through[:, 2 * STATE:] *= reset
                weights += before.T @ through
                inputs += (words[:, t][None] == np.arange(256)[:, None]).astype(np.float32) @ given
                down = down * keep + through @ recurrent.T
            grads[f"in{way}"], grads[f"state{way}"] = inputs, weights
        return grads


def train_network(words: list[np.ndarray], labels: np.ndarray, languages: list[str], passes: int = 2,
                  batch: int = 256, rate: float = 0.01) -> ByteNetwork:
    """Learn from words (byte arrays) and the index of each one's language.

    A batch holds words of one length; steps are scaled by running moments of the gradients.
    """
    network = ByteNetwork(languages)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in network.weights.items()}
    lengths = np.array([len(w) for w in words])
    random, step = np.random.default_rng(6), 0
    for turn in range(passes):
        batches = []
        for length in np.unique(lengths):
            members = random.permutation(np.flatnonzero(lengths == length))
            batches += [members[i:i + batch] for i in range(0, len(members), batch)]
        for i in random.permutation(len(batches)):
            step += 1
            found = network.gradients(np.stack([words[j] for j in batches[i]]), labels[batches[i]])
            for key, gradient in found.items():
                first, second = moments[key]
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient * gradient - second)
                size = rate * 0.3 ** turn * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                network.weights[key] -= size * first / (np.sqrt(second) + 1e-8)
    return network


def _sections(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of all word sections, and the index of each text's first one."""
    starts, ends, first = token_spans(data, offsets, _LETTERS)
    parts = (ends - starts + SECTION - 1) // SECTION
    before = np.append(0, np.cumsum(parts))
    begin = np.repeat(starts, parts) + SECTION * (np.arange(before[-1]) - np.repeat(before[:-1], parts))
    return begin, np.minimum(np.repeat(ends, parts) - begin, SECTION), before[first]


def fit_language(documents: DataFrame) -> ByteNetwork | None:
    """Learn from documents with ``text`` and ``lang``; null languages are passed over.

    The first ``MAX_DOCUMENTS`` distinct texts of each language by a hash of the
    text are used. Returns None if there is nothing to learn from.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("h"))
    distinct = saved(known.select("lang", "h").distinct(), "texts")
    texts = {r.lang: r["count"] for r in distinct.groupBy("lang").count().collect()}
    if not texts:
        return None
    # A threshold that some four times the wanted number pass leaves little to sort.
    share = F.create_map(*(F.lit(x) for lang, n in texts.items() for x in (lang, min(1.0, 4 * MAX_DOCUMENTS / n))))[F.col("lang")]
    place = F.pmod("h", F.lit(1_000_000))
    first = (distinct.where(place < share * 1_000_000)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(place, "h")))
             .where(F.col("rank") <= MAX_DOCUMENTS).drop("rank"))
    rows = known.join(F.broadcast(first), ["lang", "h"]).groupBy("lang", "h").agg(F.min("text").alias("text")).orderBy("lang", "h").collect()
    random, languages = np.random.default_rng(4), sorted(texts)
    words, labels = [], []
    for label, lang in enumerate(languages):
        data, offsets = text_bytes(pa.array([r.text for r in rows if r.lang == lang], pa.string()))
        data = LOWER[data]
        begin, length, _ = _sections(data, offsets)
        drawn = random.permutation(len(begin))[:TRAINING_WORDS // len(languages)]
        words += [data[b:b + n] for b, n in zip(begin[drawn], length[drawn])]
        labels += [label] * len(drawn)
    return train_network(words, np.array(labels), languages) if words else None


def predict_language(documents: DataFrame, network: ByteNetwork | None, drop_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the mean probability of that language) to every document.

    Null texts and texts without a letter are of unknown language, with a score of 0.
    """
    def predict(texts: pa.Array) -> list:
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        begin, length, first = _sections(data, offsets)
        if network is None or not len(begin):
            return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
        _, at, word = np.unique(span_hashes(data, begin, begin + length), return_index=True, return_inverse=True)
        sums = np.zeros((len(at), len(network.languages)), np.float32)
        for size in np.unique(length[at]):
            same = np.flatnonzero(length[at] == size)
            for part in np.array_split(same, len(same) // 8192 + 1):
                sums[part] = network.probabilities(data[begin[at[part]][:, None] + np.arange(size)]).sum(0)
        totals = np.zeros((len(begin) + 1, sums.shape[1]))
        np.cumsum(sums[word], axis=0, out=totals[1:])
        pooled = totals[first[1:]] - totals[first[:-1]]
        best, score = pooled.argmax(1), pooled.max(1) / np.maximum(pooled.sum(1), 1e-9)
        plain = np.append(0, np.cumsum((data >= 97) & (data <= 122)))
        lettered = plain[offsets[1:]] > plain[offsets[:-1]]
        for i in np.flatnonzero(~lettered):
            lettered[i] = any(c.isalpha() for c in texts[i].as_py())
        return [[network.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                np.where(lettered, np.clip(score, 0, 1), 0.0)]

    return add_text_columns(documents, "text", "lang_pred string, score double", predict, drop_text, block_bytes=4 << 20)


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned outside the held-out quarter."""
    documents = read_table(spark, root, "documents")
    held_out = id_fold("doc_id", 4) == 2
    network = fit_language(documents.where(~held_out))
    return predict_language(documents.select("doc_id", held_out.alias("held_out"), "text"), network, drop_text=True)
