"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of UTF-8 bytes in both directions and gives every
position a distribution over the languages; a document's distribution is the
mean over all its positions. It is trained in numpy, by backpropagation through
time, on windows from a bounded sample of labelled documents, and applied to
whole texts in parallel.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.llm.common import read_documents, sampled

HIDDEN = 12
#: Bytes of a window when training and when reading.
TRAIN_WINDOW, WINDOW = 64, 128
#: Windows read at once.
BATCH = 2048
SAMPLE_DOCUMENTS = 6000
EPOCHS, TRAIN_BATCH, RATE = 8, 128, 0.01
HOLD_OUT = (4, 2)  # a document is held out if its id's crc32 leaves 2 on division by 4
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteGru:
    """Both directions run side by side: first axis 0 forwards, 1 backwards."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 5) -> None:
        rng, h, n = np.random.default_rng(seed), hidden, len(languages)
        self.languages = languages
        self.weights = {
            "x": rng.normal(0, 0.3, (2, 256, 3 * h)).astype(np.float32),
            "h": rng.normal(0, h**-0.5, (2, h, 3 * h)).astype(np.float32),
            "o": rng.normal(0, h**-0.5, (2, h, n)).astype(np.float32),
            "b": np.zeros(n, np.float32),
        }

    def step(self, t: int, data: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state, and the gates that lead to it; ``data``: bytes as (time, window)."""
        h = state.shape[2]
        given = np.stack([self.weights["x"][0][data[t]], self.weights["x"][1][data[-1 - t]]])
        past = state @ self.weights["h"]
        gates = _sigmoid(given[:, :, : 2 * h] + past[:, :, : 2 * h])
        keep, reset = gates[:, :, :h], gates[:, :, h:]
        fresh = np.tanh(given[:, :, 2 * h :] + reset * past[:, :, 2 * h :])
        return fresh + keep * (state - fresh), keep, reset, fresh, past[:, :, 2 * h :]

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """(time, window, language) for bytes given as (time, window)."""
        steps, n = data.shape
        state = np.zeros((2, n, self.weights["h"].shape[1]), np.float32)
        scores = np.zeros((steps, n, len(self.languages)), np.float32) + self.weights["b"]
        for t in range(steps):
            state = self.step(t, data, state)[0]
            part = state @ self.weights["o"]
            scores[t] += part[0]
            scores[-1 - t] += part[1]
        return softmax(scores)

    def gradients(self, data: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        steps, n = data.shape
        h = self.weights["h"].shape[1]
        states, kept = [np.zeros((2, n, h), np.float32)], []
        scores = np.zeros((steps, n, len(self.languages)), np.float32) + self.weights["b"]
        for t in range(steps):
            state, *gates = self.step(t, data, states[-1])
            states.append(state)
            kept.append(gates)
            part = state @ self.weights["o"]
            scores[t] += part[0]
            scores[-1 - t] += part[1]
        error = softmax(scores)
        error[:, np.arange(n), truth] -= 1
        error /= steps * n
        out = {k: np.zeros_like(w) for k, w in self.weights.items()}
        out["b"] = error.sum(axis=(0, 1))
        back = np.zeros((2, n, h), np.float32)
        for t in range(steps - 1, -1, -1):
            here, state = np.stack([error[t], error[-1 - t]]), states[t]
            keep, reset, fresh, past = kept[t]
            out["o"] += states[t + 1].transpose(0, 2, 1) @ here
            back += here @ self.weights["o"].transpose(0, 2, 1)
            d_fresh = back * (1 - keep) * (1 - fresh**2)
            d_keep = back * (state - fresh) * keep * (1 - keep)
            d_reset = d_fresh * past * reset * (1 - reset)
            given = np.concatenate([d_keep, d_reset, d_fresh], axis=2)
            inner = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=2)
            np.add.at(out["x"][0], data[t], given[0])
            np.add.at(out["x"][1], data[-1 - t], given[1])
            out["h"] += state.transpose(0, 2, 1) @ inner
            back = back * keep + inner @ self.weights["h"].transpose(0, 2, 1)
        return out

    def fit(self, windows: list[bytes], truth: np.ndarray, epochs: int = EPOCHS) -> None:
        """Adam over shuffled windows of equal length."""
        data = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1).T
        rng, mean, spread, n = np.random.default_rng(7), {}, {}, 0
        total = epochs * -(-len(windows) // TRAIN_BATCH)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), TRAIN_BATCH):
                pick, n = order[at : at + TRAIN_BATCH], n + 1
                for k, g in self.gradients(data[:, pick], truth[pick]).items():
                    mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                    spread[k] = 0.99 * spread.get(k, 0) + 0.01 * g * g
                    step = mean[k] / (1 - 0.9**n) / (np.sqrt(spread[k] / (1 - 0.99**n)) + 1e-8)
                    self.weights[k] -= np.float32(RATE * (1 - 0.9 * n / total)) * step.astype(np.float32)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean distribution over all positions of each text; texts are not empty."""
        counts = np.array([-(-len(t) // WINDOW) for t in texts])
        owner, total = np.repeat(np.arange(len(texts)), counts), np.zeros((len(texts), len(self.languages)))
        padded = b"".join([t.ljust(c * WINDOW, b" ") for t, c in zip(texts, counts.tolist(), strict=True)])
        data = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
        last = np.cumsum(counts) - 1
        sizes = np.full(len(data), WINDOW)
        sizes[last] = [len(t) - (c - 1) * WINDOW for t, c in zip(texts, counts.tolist(), strict=True)]
        for at in range(0, len(data), BATCH):
            pick = slice(at, at + BATCH)
            found = self.probabilities(np.ascontiguousarray(data[pick].T))
            found[np.arange(WINDOW)[:, None] >= sizes[pick]] = 0
            np.add.at(total, owner[pick], found.sum(axis=0))
        return total / total.sum(axis=1, keepdims=True)


def softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=-1, keepdims=True))
    out /= out.sum(axis=-1, keepdims=True)
    return out


def train(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ByteGru | None:
    """Train on two windows of each of at most ``sample`` documents (doc_id, text, lang).

    The sample is the documents with the smallest hashes of their ids. Without
    labelled text there is no model.
    """
    room = F.greatest(F.length("text") - TRAIN_WINDOW, F.lit(1))
    places = [(F.pmod(F.xxhash64("doc_id", F.lit(turn)), room) + 1).cast("int") for turn in (1, 2)]
    # Only the windows are sorted and sent, never whole texts.
    parts = F.array(*[F.substring("text", p, F.lit(TRAIN_WINDOW)) for p in places]).alias("parts")
    usable = labelled.where("lang is not null and length(text) > 0").select("doc_id", "lang", parts)
    chosen = sampled(usable, "doc_id", sample, labelled.where("lang is not null").count())
    rows = chosen.select("lang", F.explode("parts").alias("part")).collect()
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    windows = [r["part"].encode()[:TRAIN_WINDOW].ljust(TRAIN_WINDOW, b" ") for r in rows]
    model = ByteGru(languages)
    model.fit(windows, np.array([languages.index(r["lang"]) for r in rows]))
    return model


def identify(docs: DataFrame, model: ByteGru | None) -> DataFrame:
    """doc_id, lang_pred and score (its mean probability) of every row's whole text.

    Texts that are null or have no letter are undetermined, with score 0, as is
    everything without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        network = shared.value
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        known = [bool(t and _LETTER.search(t)) and network is not None for t in texts]
        if any(known):
            found = network.documents([t.encode("utf-8", "replace") for t in texts[known]])
            out.loc[known, "lang_pred"] = [network.languages[i] for i in found.argmax(axis=1)]
            out.loc[known, "score"] = found.max(axis=1)
        return out

    return docs.select("doc_id", label(docs["text"]).alias("_label")).select("doc_id", "_label.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, data_dir)
    part, out = HOLD_OUT
    held_out = F.crc32(F.col("doc_id").cast("string")) % part == out
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
