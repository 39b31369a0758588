"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Test questions and answers are normalised to words and cut into windows of
consecutive words. The automaton holds all windows, each word as a short code,
and reads every document once, whatever the number of windows. What it finds is
mapped back to character offsets of the original text.

The automaton goes to every task, so its size is bounded: windows beyond the
bound form further automata, which read the stored documents in turn.
"""

from __future__ import annotations

import re
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.llm.common import load, read_documents, stored

#: Consecutive words that count as a passage; a shorter item is one window.
WINDOW = 10
#: Windows (counted once for each item that has them) in one automaton, about 100 MB.
AUTOMATON_WINDOWS = 100_000
#: ASCII letters and digits and everything beyond ASCII are parts of words; A-Z count as a-z.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Digits of word codes; the first digit of a code has letters of its own, so codes only match as a whole.
BASE, FIRST, OTHER = 64, 0x100, 0x200

HITS = "array<struct<first:int,last:int,start:int,end:int>>"
FOUND = f"struct<n_words:long,hits:{HITS},items:array<string>>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


def windows(benchmark: DataFrame) -> DataFrame:
    """Distinct rows (window, item): the items' windows as words joined by spaces; ``item`` is the id as text."""

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            words = [w.decode("utf-8", "surrogatepass") for w in split_words(text)]
            last = max(len(words) - WINDOW, 0)
            found.append([" ".join(words[i : i + WINDOW]) for i in range(last + 1)] if words else [])
        return pd.Series(found)

    item = benchmark["item_id"].cast("string").alias("item")
    return benchmark.select(item, F.explode(cut(benchmark["text"])).alias("window")).distinct()


class Passages:
    """Windows with the items that have them; the automaton is built where it is first used."""

    def __init__(self, rows: list[tuple[str, str | None]]) -> None:
        self.items: dict[str, list[str]] = {}
        for window, item in rows:
            self.items.setdefault(window, []).extend([] if item is None else [item])
        self.automaton = None

    def build(self) -> None:
        split = [w.encode("utf-8", "surrogatepass").split() for w in self.items]
        vocabulary = dict.fromkeys(word for words in split for word in words)
        self.width = 1
        while BASE**self.width < len(vocabulary):
            self.width += 1
        for n, word in enumerate(vocabulary):
            digits = [n // BASE**k % BASE for k in range(self.width)]
            vocabulary[word] = chr(FIRST + digits[0]) + "".join(chr(OTHER + d) for d in digits[1:])
        self.codes, self.unknown = vocabulary, " " * self.width
        self.automaton = ahocorasick.Automaton()
        for words, items in zip(split, self.items.values(), strict=True):
            self.automaton.add_word("".join(map(vocabulary.__getitem__, words)), (len(words), items))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
        """Number of words, the merged passages (first and last word, start and end offset) and their items."""
        words = split_words(text)
        if not self.items or not words:
            return len(words), [], []
        if self.automaton is None:
            self.build()
        spans, found = [], {}
        for at, value in self.automaton.iter("".join(map(self.codes.get, words, repeat(self.unknown)))):
            last = at // self.width
            spans.append((last - value[0] + 1, last))
            found[id(value)] = value[1]
        if not spans:
            return len(words), [], []
        places = [m.span() for m in WORD.finditer(text)]
        hits = [(i, j, places[i][0], places[j][1]) for i, j in merged(spans)]
        return len(words), hits, sorted({item for items in found.values() for item in items})


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (first, last) in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _finder(spark: SparkSession, rows: list[tuple[str, str | None]]):
    shared = spark.sparkContext.broadcast(Passages(rows))

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.find(text) for text in texts]
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return find


def _union(hits: pd.Series) -> pd.Series:
    """Passages found by several automata, merged."""
    out = []
    for found in hits:
        starts = {h["first"]: h["start"] for h in found}
        ends = {h["last"]: h["end"] for h in found}
        out.append([(i, j, starts[i], ends[j]) for i, j in merged([(h["first"], h["last"]) for h in found])])
    return pd.Series(out)


def find_passages(docs: DataFrame, benchmark: DataFrame, automaton_windows: int = AUTOMATON_WINDOWS) -> DataFrame:
    """Where documents hold windows of the benchmark's items, one row per document row.

    Returns doc_id, n_words, ``hits`` (merged passages in order: numbers of their
    first and last word, start and end offset in the text's characters) and
    ``items`` (ids of the items with a window in the text, as sorted strings).
    Null and empty texts have no words and no hits; items without words find
    nothing, and those without an id mark words but are not listed. Items with
    equal ids count as one. Other columns of either table play no part.
    """
    spark = docs.sparkSession
    table = stored(windows(benchmark), "benchmark_windows")
    parts = max(1, -(-table.count() // automaton_windows))
    part = F.pmod(F.xxhash64("window", "item"), F.lit(parts))

    def finder(k: int):
        return _finder(spark, [(r["window"], r["item"]) for r in table.where(part == k).collect()])

    texts = docs.select("doc_id", "text")
    if parts == 1:
        return texts.select("doc_id", finder(0)("text").alias("found")).select("doc_id", "found.*")
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "decontamination_texts")
    found = None
    for k in range(parts):
        one = stored(texts.select("row", "doc_id", finder(k)("text").alias("found")), "passages")
        found = one if found is None else found.union(one)
    return (
        found.groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("found.n_words").alias("n_words"),
            F.flatten(F.collect_list("found.hits")).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
        )
        .select("doc_id", "n_words", F.pandas_udf(_union, HITS)("hits").alias("hits"), "items")
    )


def hit_words(hits: Column) -> Column:
    """Words inside the merged passages of ``find_passages``."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = find_passages(read_documents(spark, data_dir), load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
