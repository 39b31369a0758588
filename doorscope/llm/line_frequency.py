"""Quality rules from line frequency across documents.

Lines that many different documents of one host repeat (menus, notices, shared
passages) are boilerplate. Every document's normalised lines are hashed, the
distinct documents behind each (host, line) are counted, lines above the limit
are removed, and a document that is little but such lines is rejected, as is
one that fails the length and repetition rules on its own text.

Copies of one document say nothing about boilerplate, so a document counts by
its own wording: the lines that neither are shared by many rows nor resemble such
a line. Pages around one template differ there, however little it is. A near copy
with some words changed has no such line, as its changed lines still resemble the
original's; it and exact copies count by the rarest of their shared lines.

Everything is DataFrame code. Texts are read once for the profile; the counts
shuffle only hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.llm.common import SPACE, document_key, read_documents, stored, whole_rows, words

WINDOW = 8
#: More distinct documents than this on one host make a line boilerplate.
MAX_DOCUMENTS = 20
#: Lines resemble each other if they share one of so many sampled word triples (pairs in lines under SHORT words).
SAMPLED, SHORT = 4, 8
#: A document that keeps less than this share of its words is depleted.
MIN_KEPT_SHARE = 0.2
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_KEY, _HOST, _TEXT = "_key", "_host", "_text"


def _window_hashes(hashes: Column) -> Column:
    """Hash of each window of eight consecutive words, from the words' hashes."""
    last = F.size(hashes) - WINDOW
    return F.when(
        last >= 0,
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(pairs: Column) -> Column:
    """Words covered by windows whose hash occurs twice, from (hash, position) sorted by hash."""

    def same(p: Column, q: Column) -> Column:
        return F.coalesce(p["h"] == q["h"], F.lit(False))

    repeated = F.filter(
        pairs, lambda p, i: same(p, F.get(pairs, i - 1)) | same(p, F.get(pairs, i + 1))
    )
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda p: p["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")
        ),
        lambda a: a["n"],
    )


def _normal_lines(text: Column) -> Column:
    """Lines in lower case, trimmed, with single spaces."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t\\x0B\\f\\r]+", " "))
    return F.transform(F.split(plain, "\n"), lambda x: F.trim(x))


def _sample(parts: Column) -> Column:
    """The smallest hashes of a line's word triples or pairs, different for each host."""
    long = F.size(parts) >= SHORT
    last = F.greatest(F.size(parts) - F.when(long, 3).otherwise(2), F.lit(0))
    hashes = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(
            _HOST, F.get(parts, i), F.get(parts, i + 1), F.when(long, F.get(parts, i + 2))
        ),
    )
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SAMPLED)


def profile(docs: DataFrame) -> DataFrame:
    """One row per document: its own measures and its hashed lines with their words and samples."""
    texts = docs.select(
        document_key(docs).alias(_KEY),
        docs["doc_id"].alias("doc_id"),
        docs["source"].alias(_HOST),
        F.coalesce(docs["text"], F.lit("")).alias(_TEXT),
    )
    lines = F.filter(F.split(F.col(_TEXT), "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    measured = texts.select(
        _KEY,
        "doc_id",
        _HOST,
        words(F.col(_TEXT)).alias("w"),
        lines.alias("raw_lines"),
        (
            F.length(_TEXT) - F.length(F.regexp_replace(F.col(_TEXT), "[#*$%&|<>]", ""))
        ).cast("long").alias("n_symbols"),
        F.transform(
            F.transform(
                F.filter(_normal_lines(F.col(_TEXT)), lambda x: x != ""),
                lambda x: F.struct(x.alias("line"), F.split(x, " ").alias("parts")),
            ),
            lambda x: F.struct(
                F.xxhash64(x["line"]).alias("h"),
                F.size(x["parts"]).alias("n"),
                _sample(x["parts"]).alias("sample"),
            ),
        ).alias("lines"),
    ).select(
        _KEY,
        "doc_id",
        _HOST,
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("raw_lines") - F.size(F.array_distinct("raw_lines"))).cast("long").alias("n_dup_lines"),
        "lines",
        F.transform("w", lambda x: F.xxhash64(x)).alias("hashes"),
    )
    windows = measured.withColumn("windows", _window_hashes(F.col("hashes")))
    pairs = windows.withColumn(
        "pairs",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(
                F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
            ),
        ),
    )
    return pairs.select(
        _KEY,
        "doc_id",
        _HOST,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.coalesce(_repeated_words(F.col("pairs")), F.lit(0)).cast("long").alias("n_repeat_words"),
        "lines",
    )


def frequent_lines(profiles: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Keys (see ``_lines``) of the lines that more distinct documents of a host share than allowed."""
    lines = _lines(profiles, F.array_distinct("lines"))
    shared = stored(
        lines.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > max_documents),
        "shared_lines",
    )
    held = stored(lines.join(shared, "key").select("_row", "key", "rows", "sample"), "held_lines")
    samples = stored(held.select(F.explode("sample").alias("part")).distinct(), "shared_samples")
    known = (
        lines.select("_row", F.explode("sample").alias("part"))
        .join(samples, "part")
        .groupBy("_row")
        .agg(F.collect_set("part").alias("known"))
    )
    rarest = held.groupBy("_row").agg(F.min(F.struct("rows", "key"))["key"].alias("rarest"))
    own = F.filter("lines", lambda x: ~F.arrays_overlap(x["sample"], F.col("known")))
    told_apart = (
        profiles.select("_row", "lines")
        .join(rarest, "_row")
        .join(known, "_row")
        .select("_row", F.coalesce(F.array_min(own["h"]), "rarest").alias("document"))
    )
    return (
        held.select("_row", "key")
        .join(told_apart, "_row")
        .select("key", "document")
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > max_documents)
        .select("key")
    )


def _lines(profiles: DataFrame, lines: Column) -> DataFrame:
    """One row per line, with ``key``, the hash of its host and wording."""
    each = profiles.select("_row", _HOST, F.explode(lines).alias("line"))
    return each.select("_row", F.xxhash64(_HOST, "line.h").alias("key"), "line.*")


def assess(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Measures and verdict per document.

    Returns ``_key`` (see ``document_key``), doc_id, the measures, n_removed_words,
    ``removed`` (hashes of the lines to take out, null for none), base_failed and
    kept. A null text has no words and fails; a null source is one host of its
    own; repeated rows get a verdict each; an empty table gives an empty result.
    """
    profiles = stored(
        profile(docs).withColumn("_row", F.monotonically_increasing_id()), "line_profiles"
    )
    removed = (
        _lines(profiles, F.col("lines"))
        .join(stored(frequent_lines(profiles, max_documents), "frequent_lines"), "key")
        .groupBy("_row")
        .agg(F.sum("n").alias("n_removed_words"), F.collect_set("h").alias("removed"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    gone = F.coalesce("n_removed_words", F.lit(0))
    depleted = (gone > 0) & (F.col("n_words") - gone < MIN_KEPT_SHARE * F.col("n_words"))
    return (
        profiles.drop("lines")
        .join(removed, "_row", "left")
        .withColumn("n_removed_words", gone.cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
        .drop("_row")
    )


def clean(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The documents that pass, without their boilerplate lines; columns as given.

    ``n_chars``, where present, is brought up to date for texts that lost lines.
    """
    verdicts = (
        assess(docs, max_documents)
        .where("kept")
        .groupBy(F.col(_KEY).alias("_kept_key"))
        .agg(F.first("removed").alias("_removed"))
    )
    text = F.col("doc.text")
    lines = F.split(text, "\n")
    left = F.filter(
        lines,
        lambda x: ~F.array_contains(
            F.col("_removed"),
            F.xxhash64(F.trim(F.lower(F.regexp_replace(x, SPACE, " ")))),
        ),
    )
    changed = F.col("_removed").isNotNull()
    out = whole_rows(docs).join(verdicts, F.col("_key") == F.col("_kept_key"))
    doc = F.col("doc").withField("text", F.when(changed, F.array_join(left, "\n")).otherwise(text))
    out = out.select(doc.alias("doc"), changed.alias("changed"))
    if "n_chars" in docs.columns:
        length = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("changed"), length).otherwise(F.col("doc.n_chars"))
        out = out.select(F.col("doc").withField("n_chars", n_chars).alias("doc"))
    return out.select("doc.*")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return assess(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_words",
    )
