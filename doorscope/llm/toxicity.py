"""Toxicity of documents: boosted trees over a few dense measures of the text, calibrated.

The measures are the density of insulting words, how near these stand to words
for "you", capitals, punctuation, and letters replaced or cut up by symbols.
The insults come from a short general list and from the labelled documents:
words and word beginnings that toxic documents have and others don't.

Everything is learned from a bounded sample of labelled documents in two
halves. Words learned from one half measure the other, and trees grown on one
half give the scores by which the other calibrates, so nothing is judged by
what it was learned from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.llm.boosting import BoostedTrees, Isotonic
from doorscope.llm.bpe_model import Memo
from doorscope.llm.common import load, read_documents, stored

#: General insults, in any inflection that begins like this.
INSULTS = (
    "arsehole", "asshole", "bastard", "bitch", "clown", "cretin", "cunt", "disgusting", "dumbass", "fuck",
    "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "shithead", "stupid", "trash", "worthless",
)
#: Words for the person spoken to, in English, German, French and Spanish.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split())
LOOKALIKES = str.maketrans("0134578@$!", "oieastbasi")

SAMPLE_DOCUMENTS = 12_000
LEARNED_TERMS = 400
BEGINNINGS = (4, 5, 6)
NEAR_WORDS = 5
MEMO = 300_000
HOLD_OUT = (5, 0)  # a document is held out if its id's crc32 leaves 0 on division by 5

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_]+(?:[\d@$!*._+\-]+[^\W\d_]+)+")
#: Kinds of bytes: 1 letter, 2 capital, 3 digit, 4 punctuation and symbols; 0 white space and the like.
_KINDS = np.zeros(256, np.uint8)
for _byte in range(256):
    _c = chr(_byte)
    _KINDS[_byte] = 1 if _c.islower() or _byte > 127 else 2 if _c.isupper() else 3 if _c.isdigit() else 4 * (_byte > 32)


def terms(word: str) -> list[str]:
    """What a word can be known by: the whole word, marked by $, and its beginnings."""
    return [word + "$", *[word[:n] for n in BEGINNINGS if len(word) >= n]]


class Measures:
    """Dense measures of a text, given the learned terms."""

    def __init__(self, learned: frozenset[str]) -> None:
        self.__setstate__({"learned": learned})

    def __getstate__(self) -> dict:
        return {"learned": self.learned}

    def __setstate__(self, state: dict) -> None:
        self.learned = state["learned"]
        self.kinds = Memo(self._kind, MEMO)

    def _kind(self, word: str) -> int:
        """Bits: 1 a general insult, 2 a learned one, 4 "you"."""
        return word.startswith(INSULTS) + 2 * (not self.learned.isdisjoint(terms(word))) + 4 * (word in YOU)

    def __call__(self, text: str | None) -> list[float]:
        text = text or ""
        found = _WORD.findall(text.lower())
        kinds = np.fromiter(map(self.kinds.__getitem__, found), np.uint8, len(found))
        insults, you = np.flatnonzero(kinds & 3), np.flatnonzero(kinds & 4)
        near = 0
        if len(insults) and len(you):
            at = np.searchsorted(you, insults)
            gap = np.minimum(np.abs(you[np.maximum(at - 1, 0)] - insults), np.abs(you[np.minimum(at, len(you) - 1)] - insults))
            near = int((gap <= NEAR_WORDS).sum())
        signs = _KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
        _, lower, upper, digits, marks = np.bincount(signs, minlength=5).tolist()
        letter, mark = (signs == 1) | (signs == 2), signs >= 3
        inside = int((letter[:-2] & mark[1:-1] & letter[2:]).sum()) if len(signs) > 2 else 0
        hidden = 0
        if inside:
            for word in _DISGUISED.findall(text.lower()):
                plain = "".join(_WORD.findall(word.translate(LOOKALIKES)))
                hidden += bool(self._kind(plain) & 3)
        general, learned = int((kinds & 1).sum()), int((kinds & 2 > 0).sum())
        n, chars = max(len(found), 1), max(len(signs), 1)
        return [
            general / n, float(general), learned / n, float(learned), near / n, hidden / n, float(hidden),
            upper / max(lower + upper, 1), marks / chars, digits / chars, text.count("!") / chars, inside / n,
            float(np.log1p(len(found))),
        ]


class ToxicityModel:
    """Score of a text between 0 and 1; without both kinds of labels, the share of toxic ones."""

    def __init__(self, measures: Measures, x: np.ndarray, y: np.ndarray, half: np.ndarray) -> None:
        self.measures, self.share = measures, float(y.mean()) if len(y) else 0.0
        self.trees = None
        if all(len(set(y[half == k])) == 2 for k in (0, 1)):
            raw = np.zeros(len(y))
            for k in (0, 1):
                raw[half == k] = BoostedTrees().fit(x[half != k], y[half != k]).raw(x[half == k])
            self.trees, self.calibrate = BoostedTrees().fit(x, y), Isotonic().fit(raw, y)

    def scores(self, texts: pd.Series) -> np.ndarray:
        if self.trees is None or not len(texts):
            return np.full(len(texts), self.share)
        return self.calibrate(self.trees.raw(np.array([self.measures(t) for t in texts])))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents that have each term, by half and label."""
    for batch in batches:
        seen: Counter = Counter()
        for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"], strict=True):
            own = {t for w in set(_WORD.findall((text or "").lower())) for t in terms(w)}
            seen.update((t, half, toxic) for t in own)
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["term", "half", "toxic", "n"])


def _learned(counts: pd.DataFrame, toxic: float, clean: float) -> frozenset[str]:
    """Terms that mark toxic documents, from columns t and c: toxic and other documents with the term."""
    odds = np.log((counts["t"] + 0.5) / (toxic + 1)) - np.log((counts["c"] + 0.5) / (clean + 1))
    good = (counts["t"] >= max(3, 0.01 * toxic)) & (odds >= 2.5)
    strength = (odds * np.sqrt(counts["t"]))[good]
    return frozenset(counts["term"][strength.sort_values(ascending=False, kind="stable").index[:LEARNED_TERMS]])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents, those with the smallest hashes of their ids.

    ``labels`` has doc_id and toxic (0 or 1); null labels are left out, and of
    several for one document the largest counts.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    half = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)).cast("int")
    # The sample is bounded by its parameter, so it may go to every task.
    rows = stored(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("half", half), "toxicity_sample"
    )

    def hits(toxic: int, half: int) -> Column:
        return F.sum(F.when((F.col("toxic") == toxic) & (F.col("half") == half), F.col("n")).otherwise(0))

    counted = (
        rows.mapInPandas(_count_terms, "term string, half int, toxic int, n long")
        .groupBy("term")
        .agg(*[hits(t, h).alias(f"{'ct'[t]}{h}") for t in (0, 1) for h in (0, 1)])
        .where("t0 + t1 >= 3 and t0 + t1 > 0.2 * (c0 + c1)")
        .orderBy(F.desc(F.expr("(t0 + t1) / (c0 + c1 + 1)")), "term")
        .limit(50 * LEARNED_TERMS)
        .toPandas()
    )
    sizes = {(r["toxic"], r["half"]): r["count"] for r in rows.groupBy("toxic", "half").count().collect()}

    def learned(*halves: int) -> Measures:
        table = pd.DataFrame(
            {"term": counted["term"], **{k: sum(counted[f"{k}{h}"] for h in halves).astype(float) for k in "tc"}}
        )
        return Measures(_learned(table, *[sum(sizes.get((k, h), 0) for h in halves) for k in (1, 0)]))

    by_half = docs.sparkSession.sparkContext.broadcast([learned(1), learned(0)])

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series, halves: pd.Series) -> pd.Series:
        return pd.Series([by_half.value[h](t) for t, h in zip(texts, halves, strict=True)])

    data = rows.select("toxic", "half", measured("text", "half").alias("x"), "doc_id").orderBy("doc_id").toPandas()
    x = np.array(data["x"].tolist(), dtype=float)
    return ToxicityModel(learned(0, 1), x, data["toxic"].to_numpy(float), data["half"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Calibrated chance that a text is toxic; null counts as an empty text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts), index=texts.index)

    return score(text)


def _split(docs: DataFrame, data_dir: str) -> tuple[Column, ToxicityModel]:
    part, out = HOLD_OUT
    held_out = F.crc32(F.col("doc_id").cast("string")) % part == out
    return held_out, train(docs, load(docs.sparkSession, data_dir, "labels").where(~held_out))


def remove_toxic(docs: DataFrame, data_dir: str, limit: float = 0.5) -> DataFrame:
    """The documents that score below the limit, by a model learned from the folder's labels."""
    _, model = _split(docs, data_dir)
    return docs.where(toxicity_score(docs["text"], model) < limit)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic."""
    docs = read_documents(spark, data_dir)
    held_out, model = _split(docs, data_dir)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
