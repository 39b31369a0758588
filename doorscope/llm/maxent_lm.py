"""Language-model scores of documents from a hashed maximum-entropy model.

The next word depends on the two words before it, through weights for the last
word, for the one before that (skipping one), and for the pair. The softmax is
factored: first the word's class, then its place within the class. The most
frequent words have classes formed by what stands around them, and their places
depend on the context too. All other words have classes by their ending, within
which they keep their relative frequencies.

Every word of the corpus has weights as a context. Words and pairs are hashed to
rows of a table whose size follows from the number of tokens; the most frequent
words have rows of their own. Counts cover all training documents. Each task
updates the weights by gradient steps over its part of the documents, and the
tasks' weights are averaged, each row by how often a task has seen it. Words
outside the broadcast dictionary get their counts by a join on the word's hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorscope.llm.common import read_documents, stored

#: Words whose counts go to every task; at most so many, the most frequent.
DICTIONARY_WORDS = 200_000
#: Classes of frequent words, words in each, and classes by ending for all other words.
CLASSES, PLACES, ENDINGS = 32, 32, 16
#: Bits of the numbers by which words outside the dictionary are told apart as contexts.
RARE_BITS = 24
#: Rows of context weights as a power of 2: at least, and at most (64 MB, which every task can hold).
LEAST_ROWS, MOST_ROWS = 12, 18
SKETCH = 64
BATCH_TOKENS, RATE, SMOOTH = 8192, 1.0, 10.0
#: Numbers in one part of what tasks hand over, and tasks that are added up at once.
PART_SIZE, ADDED_AT_ONCE = 500_000, 16
#: A training task reads at least so many tokens for each row of weights that it hands over.
TOKENS_A_ROW = 40
HOLD_OUT = (7, 2)  # a document is held out if its id's crc32 leaves 2 on division by 7
SEED = 42
NEVER = -30.0
#: Stands for what comes before a document.
START = -1


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: Counter = Counter()

    def table() -> pd.DataFrame:
        return pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    for batch in batches:
        for text in batch["text"]:
            seen.update(split_words(text))
        if len(seen) > DICTIONARY_WORDS:
            yield table()
            seen.clear()
    yield table()


def _summed(parts: DataFrame, tasks: int) -> np.ndarray:
    """Sum of equally long arrays, from rows (part, data) of so many tasks; no group adds up more than a few."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in rows["data"])
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "task": [rows["task"].iloc[0]], "data": [total.astype(np.float32).tobytes()]})

    added = parts.withColumn("task", F.spark_partition_id())
    while True:
        tasks = -(-tasks // ADDED_AT_ONCE)
        grouped = added.withColumn("task", F.floor(F.col("task") / ADDED_AT_ONCE).cast("int")).groupBy("part", "task")
        added = grouped.applyInPandas(add, "part int, task int, data binary")
        if tasks <= 1:
            break
    rows = added.select("part", "data").collect()
    return np.concatenate([np.frombuffer(r["data"], np.float32) for r in sorted(rows)] or [np.zeros(0, np.float32)])


def _parts(flat: np.ndarray) -> pd.DataFrame:
    cut = np.array_split(flat.astype(np.float32), -(-len(flat) // PART_SIZE))
    return pd.DataFrame({"part": range(len(cut)), "data": [x.tobytes() for x in cut]})


@dataclass
class Contexts:
    """Tokens in order with what stands before them.

    A word is its rank in the dictionary or, outside it, a larger number that
    tells its ending's class and, by a hash, nearly always the word.
    """

    token: np.ndarray
    last: np.ndarray
    skipped: np.ndarray

    @staticmethod
    def of(documents: list[np.ndarray]) -> Contexts:
        start = np.full(2, START, np.int32)
        joined = np.concatenate([x for ids in documents for x in (start, ids)])
        at = np.flatnonzero(joined != START)
        return Contexts(joined[at], joined[at - 1], joined[at - 2])

    def batches(self, size: int) -> Iterator[Contexts]:
        for i in range(0, len(self.token), size):
            yield Contexts(self.token[i : i + size], self.last[i : i + size], self.skipped[i : i + size])


def ending_class(word: bytes) -> int:
    """Class of a word that is not among the most frequent: words with equal endings share it."""
    return crc32(word[-2:]) % ENDINGS


def _add_rows(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows, how often each occurs, and the sums of its values in every column."""
    order = np.argsort(rows)
    ordered = rows[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    group = np.empty(len(rows), np.int64)
    group[order] = np.cumsum(new) - 1
    total = np.array([np.bincount(group, column) for column in columns], np.float32)
    return ordered[new], np.bincount(group), total.T


class MaxentModel:
    """``counts``: of the frequent words by rank; ``endings``: class of every dictionary word by its ending;
    ``others``: what all words of each ending weigh that are not frequent; ``bits``: of the table's size."""

    def __init__(self, counts: np.ndarray, endings: np.ndarray, others: np.ndarray, around: np.ndarray, bits: int) -> None:
        n = self.frequent = len(counts)
        self.known, self.bits = len(endings), bits
        self.class_of, self.place_of = (endings + CLASSES).astype(np.int64), np.zeros(n, int)
        for k, members in enumerate(_halved(np.arange(n), around, CLASSES)):
            self.class_of[members], self.place_of[members] = k, np.arange(len(members))
        weight = np.zeros((CLASSES, PLACES))
        weight[self.class_of[:n], self.place_of] = counts + 1.0
        shares = np.append(weight.sum(axis=1), others)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.class_bias = np.maximum(np.log(shares / shares.sum()), NEVER).astype(np.float32)
            places = np.log(weight / weight.sum(axis=1, keepdims=True))
        self.place_bias = np.nan_to_num(np.maximum(places, NEVER), nan=NEVER).astype(np.float32)
        self.log_others = np.log10(others)
        self.class_weights = np.zeros((2**bits, CLASSES + ENDINGS), np.float32)
        self.place_weights = np.zeros(((CLASSES + ENDINGS + 1) * CLASSES, PLACES), np.float32)

    def classes(self, words: np.ndarray) -> np.ndarray:
        """The words' classes; what comes before a document has one more."""
        inside = self.class_of[np.minimum(np.maximum(words, 0), self.known - 1)]
        found = np.where(words < self.known, inside, CLASSES + (words - self.known) % ENDINGS)
        return np.where(words == START, CLASSES + ENDINGS, found)

    def features(self, x: Contexts) -> tuple[np.ndarray, ...]:
        """Rows of the last word, the one before it, and the pair: a quarter, a quarter and half of the table."""
        quarter = 2 ** (self.bits - 2)

        def row(word: np.ndarray) -> np.ndarray:
            hashed = (word.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - (self.bits - 3))
            own = word + 1 < quarter // 2
            return np.where(own, word + 1, quarter // 2 + hashed.astype(np.int64))

        pair = x.last.astype(np.uint32) * np.uint32(2246822519) ^ x.skipped.astype(np.uint32) * np.uint32(3266489917)
        pair = (pair * np.uint32(668265263)) >> np.uint32(32 - (self.bits - 1))
        rows = row(x.last), quarter + row(x.skipped), 2 * quarter + pair.astype(np.int64)
        return tuple(r.astype(np.int32) for r in rows)

    def _chances(self, x: Contexts) -> tuple[np.ndarray, ...]:
        """Distributions over classes, and over places for the tokens that have one (``inner``)."""
        rows = self.features(x)
        scores = self.class_bias + sum(np.take(self.class_weights, r, axis=0) for r in rows)
        klass = self.classes(x.token)
        inner = np.flatnonzero(klass < CLASSES)
        row = self.classes(x.last[inner]) * CLASSES + klass[inner]
        within = self.place_bias[klass[inner]] + self.place_weights[row]
        return rows, _softmax(scores), klass, inner, row, _softmax(within)

    def log10(self, x: Contexts) -> np.ndarray:
        """Of each token's class and place; in classes by ending, of one part of what the class weighs."""
        _, classes, klass, inner, _, places = self._chances(x)
        out = np.log10(np.maximum(classes[np.arange(len(klass)), klass], 1e-30)).astype(np.float64)
        chosen = places[np.arange(len(inner)), self.place_of[x.token[inner]]]
        out[inner] += np.log10(np.maximum(chosen, 1e-30))
        other = klass >= CLASSES
        out[other] -= self.log_others[klass[other] - CLASSES]
        return out

    def update(self, x: Contexts, rate: float, seen: np.ndarray, seen_places: np.ndarray) -> None:
        """One gradient step; counts how often each row of either table occurred."""
        rows, classes, klass, inner, row, places = self._chances(x)
        classes[np.arange(len(klass)), klass] -= 1
        places[np.arange(len(inner)), self.place_of[x.token[inner]]] -= 1
        columns = np.ascontiguousarray(classes.T, np.float64)
        for feature in rows:
            at, times, total = _add_rows(feature, columns)
            self.class_weights[at] -= (rate / 3 / (times + SMOOTH)).astype(np.float32)[:, None] * total
            seen[at] += times
        if len(row):
            at, times, total = _add_rows(row, np.ascontiguousarray(places.T, np.float64))
            self.place_weights[at] -= (rate / (times + SMOOTH)).astype(np.float32)[:, None] * total
            seen_places[at] += times

    def average(self, flat: np.ndarray) -> None:
        """Take over the weights summed by ``_train``."""
        at = 0
        for table in (self.class_weights, self.place_weights):
            rows, size = len(table), table.size
            total, seen = flat[at : at + size].reshape(table.shape), flat[at + size : at + size + rows]
            table[:] = total / np.maximum(seen, 1)[:, None]
            at += size + rows


def _softmax(scores: np.ndarray) -> np.ndarray:
    if not len(scores):
        return scores
    out = np.exp(scores - scores.max(axis=1, keepdims=True))
    out /= out.sum(axis=1, keepdims=True)
    return out


def _halved(members: np.ndarray, around: np.ndarray, n: int) -> list[np.ndarray]:
    """``n`` equal classes: members are halved again and again along their direction of most spread."""
    if n == 1:
        return [members]
    if len(members) > 2:
        spread = around[members] - around[members].mean(axis=0)
        members = members[np.argsort(spread @ np.linalg.svd(spread, full_matrices=False)[2][0], kind="stable")]
    half = (len(members) + 1) // 2
    return _halved(members[:half], around, n // 2) + _halved(members[half:], around, n // 2)


def _documents(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int32) for x in batch["ids"]]


def _surroundings(coded: DataFrame, frequent: int, tasks: int) -> np.ndarray:
    """For each frequent word, what stands before and after it, hashed to a few columns."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, frequent * SKETCH))
        for batch in batches:
            x = Contexts.of(_documents(batch))
            for k, (word, other) in enumerate(((x.token, x.last), (x.last, x.token))):
                known = (word < frequent) & (other < frequent) & (word >= 0) & (other >= 0)
                key = word[known].astype(np.int64) * SKETCH + other[known] * 7919 % 65521 % SKETCH
                total[k] += np.bincount(key, minlength=total.shape[1])
        yield _parts(total.ravel())

    flat = _summed(coded.select("ids").coalesce(tasks).mapInPandas(count, "part int, data binary"), tasks)
    if not len(flat):
        return np.zeros((frequent, 2 * SKETCH))
    table = np.concatenate(flat.reshape(2, frequent, SKETCH), axis=1)
    return np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1))


def _train(coded: DataFrame, model: MaxentModel, tasks: int) -> None:
    """One pass of gradient steps over all documents, in every task from the same start."""
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = MaxentModel.__new__(MaxentModel)
        own.__dict__ = dict(shared.value.__dict__)
        own.class_weights, own.place_weights = own.class_weights.copy(), own.place_weights.copy()
        seen, seen_places, n = np.zeros(len(own.class_weights)), np.zeros(len(own.place_weights)), 0
        for batch in batches:
            for x in Contexts.of(_documents(batch)).batches(BATCH_TOKENS):
                n += 1
                own.update(x, RATE / (1 + n / 100) ** 0.5, seen, seen_places)
        if n:
            pieces = []
            for table, rows in ((own.class_weights, seen), (own.place_weights, seen_places)):
                pieces += [(table * rows[:, None]).ravel(), rows]
            yield _parts(np.concatenate(pieces))

    flat = _summed(coded.select("ids").coalesce(tasks).mapInPandas(steps, "part int, data binary"), tasks)
    if len(flat):
        model.average(flat)


def _least_count(counts: DataFrame) -> int:
    """The lowest count of the words in the dictionary, from groups of nearly equal counts."""
    group = F.floor(16 * F.log2("n"))
    room, least = DICTIONARY_WORDS, None
    for row in counts.groupBy(group.alias("k")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("k")).collect():
        room -= row["words"]
        if room < 0:
            return row["n"] * 2 if least is None else least
        least = row["n"]
    return 1


def score(docs: DataFrame, held_out: object) -> DataFrame:
    """Score every row's whole text by a model of the documents that are not held out.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen
    in training), train_tokens, base_score (add-one unigrams) and score (the
    model), both log10 probabilities. Null counts as an empty text, which is an
    end alone; repeated rows are scored and, in training, counted each. With
    nothing to learn from, both scores spread over unseen words only.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(
        texts.where("not held_out")
        .select("text")
        .mapInPandas(_count_words, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        "word_counts",
    )
    ends = texts.where("not held_out").count()
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, kinds = total + ends, distinct + (ends > 0)

    least = _least_count(counts)
    known = sorted(
        ((r["n"], bytes(r["word"])) for r in counts.where(F.col("n") >= least).collect()), key=lambda x: (-x[0], x[1])
    )
    ranks = spark.sparkContext.broadcast({word: i + 1 for i, (_, word) in enumerate(known)})
    known_counts = np.array([ends, *[n for n, _ in known]], np.float64)  # rank 0 is the end
    missing = len(known_counts)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rank = ranks.value.get
        for batch in batches:
            ids, rare = [], []
            for text in batch["text"]:
                found = split_words(text)
                own = np.array([*[rank(w, missing) for w in found], 0], np.int32)
                others = np.flatnonzero(own == missing)
                hashes = np.array([xxh64_intdigest(found[i], SEED) for i in others], np.uint64)
                endings = np.array([ending_class(found[i]) for i in others], np.int64)
                own[others] = missing + endings + ENDINGS * (hashes >> np.uint64(64 - RARE_BITS)).astype(np.int64)
                ids.append(own.tobytes())
                rare.append(hashes.view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "ids": ids, "rare": rare})

    coded = stored(
        texts.withColumn("doc_id", F.col("doc_id").cast("string"))
        .mapInPandas(encode, "doc_id string, held_out boolean, ids binary, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "coded_documents",
    )
    frequent = min(len(known_counts), CLASSES * PLACES)
    endings = np.array([ENDINGS - 1, *[ending_class(word) for _, word in known]])  # the end is always frequent
    others = np.ones(ENDINGS)  # a part for words that are not in the training documents
    by_ending = F.crc32(F.substring("word", -2, 2)) % ENDINGS
    for row in counts.groupBy(by_ending.alias("k")).agg(F.sum(F.col("n") + 1).alias("weight")).collect():
        others[row["k"]] += row["weight"]
    np.subtract.at(others, endings[1:frequent], known_counts[1:frequent] + 1)
    bits = min(max(int(np.log2(max(tokens, 1)) / 2) + 2, LEAST_ROWS), MOST_ROWS)
    tasks = max(1, round(tokens / TOKENS_A_ROW / 2**bits))
    learned = coded.where("not held_out")
    model = MaxentModel(known_counts[:frequent], endings, others, _surroundings(learned, frequent, tasks), bits)
    _train(learned, model, tasks)
    shared = spark.sparkContext.broadcast((model, known_counts))
    log_base = float(np.log10(tokens + kinds + 1))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, counts = shared.value
        logs = np.append(np.log10(counts + 1), 0.0)  # the last for all words outside the dictionary
        for batch in batches:
            documents = _documents(batch)
            if not documents:
                continue
            chance = np.concatenate([model.log10(x) for x in Contexts.of(documents).batches(BATCH_TOKENS)])
            ids = np.minimum(np.concatenate(documents), missing)
            sizes = np.array([len(d) for d in documents])
            first = np.cumsum(sizes) - sizes
            by_frequency = ids >= model.frequent
            yield pd.DataFrame(
                {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": sizes,
                    "n_known": np.add.reduceat((logs[ids] > 0).astype(np.int64), first),
                    "base": np.add.reduceat(logs[ids], first) - sizes * log_base,
                    "model": np.add.reduceat(chance + np.where(by_frequency, logs[ids], 0.0), first),
                }
            )

    columns = "row long, doc_id string, held_out boolean, n_tokens long, n_known long, base double, model double"
    measured = coded.drop("rare").mapInPandas(measure, columns)
    rare_counts = counts.where(F.col("n") < least).select(F.xxhash64("word").alias("known"), "n")
    rare = (
        coded.select(F.col("row").alias("rare_row"), F.explode("rare").alias("hash"))
        .join(rare_counts, F.col("hash") == F.col("known"))
        .groupBy("rare_row")
        .agg(F.count("*").alias("seen"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    found = measured.join(rare, F.col("row") == F.col("rare_row"), "left")
    more = F.coalesce("logs", F.lit(0.0))
    return found.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to the model and to single-word frequencies."""
    docs = read_documents(spark, data_dir)
    part, out = HOLD_OUT
    return score(docs, F.crc32(F.col("doc_id").cast("string")) % part == out)
