"""Mix sources of documents to target weights in fixed-length blocks.

The words of each source form one stream, cut into blocks of equal length. The
mix consists of shards of equal numbers of slots. For every shard, source
counts are drawn: the whole part of each source's expectation is certain, the
rest of the slots is drawn from the multinomial of the fractions. Counting each
source's slots on through the shards and sending the count through a
pseudorandom permutation of the source's blocks says which block fills a slot;
each further pass over a source has a permutation of its own, so no block comes
more than once per pass.

Everything is DataFrame code. Streams are measured in two levels (within
buckets of documents, then over buckets), so a source with most of the rows is
spread over many tasks. Reruns give the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from doorscope.llm.common import document_key, read_documents, stored, whole_rows, words

BLOCK_WORDS = 64
SHARD_SLOTS = 4096
#: Sources in order of their names weigh 1, 2, 3, 1, 2, 3, ...
WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
SEED = 17
#: Parts of a source's stream that are measured on their own.
STREAM_PARTS = 4096
#: Cells of [0, 1) by which a draw finds its source.
CELLS = 1024
SHUFFLE_ROUNDS = 24
#: Slots that one task turns into blocks.
SPREAD_SLOTS = 100_000


@dataclass(frozen=True)
class Mix:
    """``documents``: _key, doc_id, size, source_size, target, taken, lead, times; ``slots``: the mix.

    ``times`` says how often the mix takes each of the blocks that the document
    lies in, and ``lead`` how many words of the first one come before it;
    ``slots`` has shard, source number and block for each slot.
    """

    documents: DataFrame
    slots: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words per source, from (source, source_size): weighted shares of the whole, capped.

    A target stops at ``MAX_PASSES`` times its source's size and the excess goes
    to the others by weight. Sources fill up in order of size over weight, so
    one pass in that order settles which of them are full. One row per source;
    null is a source, after all others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), F.pmod(F.col("number"), F.lit(len(weights))) + 1)
    ranked = sizes.withColumn("number", (F.row_number().over(order) - 1).cast("int")).withColumn(
        "weight", weight.cast("double")
    )
    cap = F.lit(float(MAX_PASSES)) * F.col("source_size")
    fill = Window.orderBy(F.col("_cap") / F.col("weight"), "number")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.col("_before")) / F.col("_weights")
    full = F.col("_cap") <= level * F.col("weight")
    return (
        ranked.withColumn("_cap", cap)
        .withColumn("_before", F.sum("_cap").over(fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cap"))
        .withColumn("_weights", F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_full", full)
        .withColumn("_open", F.max(F.when(~F.col("_full"), level)).over(everything))
        .withColumn("target", F.when(F.col("_full"), F.col("_cap")).otherwise(F.col("_open") * F.col("weight")))
        .select("source", "number", "source_size", "weight", "target")
    )


def _streams(docs: DataFrame) -> DataFrame:
    """Each document's size and its place in the stream of its source."""
    sized = stored(
        docs.select(
            document_key(docs).alias("_key"),
            docs["doc_id"].alias("doc_id"),
            docs["source"].alias("source"),
            F.size(words(docs["text"])).cast("long").alias("size"),
        )
        .withColumn("part", F.pmod(F.xxhash64("_key", F.lit(SEED)), F.lit(STREAM_PARTS)).cast("int"))
        .withColumn("_row", F.monotonically_increasing_id()),
        "document_sizes",
    )
    within = Window.partitionBy("source", "part").orderBy("_key", "_row")
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("source").alias("_source"),
        F.col("part").alias("_part"),
        F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("offset"),
    )
    return (
        sized.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .withColumn("start", F.col("offset") + F.col("end") - F.col("size"))
        .drop("_source", "_part", "part", "end", "offset")
    )


def _shuffled(position: Column, size: Column, *key: Column) -> Column:
    """Image of a position under a pseudorandom permutation of 0 .. size-1 that ``key`` chooses.

    Every round pairs the positions up by a random mirror and swaps some of the
    pairs, which is a permutation for any size.
    """

    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, i), size) - x + size, size)
        swapped = F.pmod(F.xxhash64(*key, i, F.greatest(x, partner)), F.lit(2)) == 1
        return F.when(swapped, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), position, swap)


def _source_counts(plan: DataFrame, shard_slots: int) -> DataFrame:
    """(number, shard, count): how many slots of each shard a source fills."""
    everything = Window.partitionBy()
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    expected = F.col("target") * F.col("blocks") / F.col("source_size")
    shares = (
        plan.where("source_size > 0")
        .withColumn("slots", expected)
        .withColumn("shards", F.ceil(F.sum("slots").over(everything) / shard_slots))
        .withColumn("expected", F.col("slots") / F.col("shards"))
        .withColumn("certain", F.floor("expected"))
        .withColumn("upto", F.sum(F.col("expected") - F.col("certain")).over(upto))
        .withColumn("drawn", F.max("upto").over(everything))
        .withColumn("low", F.coalesce(F.lag("upto").over(Window.orderBy("number")), F.lit(0.0)) / F.col("drawn"))
        .withColumn("high", F.col("upto") / F.col("drawn"))
    )
    certain = shares.select(
        "number",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
        F.col("certain").alias("count"),
    )
    # One row with the number of draws, turned into a row for each draw.
    draws = (
        shares.groupBy()
        .agg(F.max("drawn").alias("drawn"), F.max("shards").alias("shards"))
        .where("drawn * shards >= 1")
        .select("drawn", "shards", F.explode(F.sequence(F.lit(1).cast("long"), F.floor(F.col("drawn") * F.col("shards") + 1e-6))).alias("draw"))
        .select(
            F.least(F.col("shards") - 1, F.floor((F.col("draw") - 1) / F.col("drawn"))).alias("shard"),
            (F.shiftrightunsigned(F.xxhash64("draw", F.lit(SEED)), 11) / F.lit(float(2**53))).alias("u"),
        )
        .withColumn("cell", F.floor(F.col("u") * CELLS))
    )
    ranges = shares.where("high > low").select(
        "number",
        "low",
        F.when(F.col("upto") >= F.col("drawn"), 1.0).otherwise(F.col("high")).alias("high"),
    )
    ranges = ranges.withColumn(
        "cell",
        F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))),
    )
    drawn = (
        draws.join(ranges, "cell")
        .where("u >= low and u < high")
        .select("number", "shard", F.lit(1).cast("long").alias("count"))
    )
    return certain.union(drawn).groupBy("number", "shard").agg(F.sum("count").alias("count"))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
) -> Mix:
    """Mix all documents to the weights of their sources.

    A null text has no words and is never taken; a null source is a source;
    rows repeated exactly each have a place in the stream. An empty table gives
    an empty mix.
    """
    streams = stored(_streams(docs), "source_streams")
    sizes = streams.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(
        source_targets(sizes, weights).withColumn("blocks", F.ceil(F.col("source_size") / block_words)),
        "source_plan",
    )
    upto = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    room = MAX_PASSES * F.col("blocks")
    counted = (
        _source_counts(plan, shard_slots)
        .join(plan.select("number", "blocks"), "number")
        .withColumn("upto", F.sum("count").over(upto))
        .withColumn("from", F.least(F.col("upto") - F.col("count"), room))
        .withColumn("to", F.least("upto", room))
        .where("to > from")
    )
    # Rows of one source and shard are few, but stand for many slots, so they are spread by number.
    total = plan.agg(F.coalesce(F.sum(F.col("target") / block_words), F.lit(0.0))).first()[0]
    counted = counted.repartition(int(total / SPREAD_SLOTS) + 1, "number", "shard")
    slots = counted.select(
        "shard", "number", "blocks", F.explode(F.expr("sequence(`from`, `to` - 1)")).alias("slot")
    ).select(
        "shard",
        "number",
        _shuffled(
            F.pmod("slot", "blocks"), F.col("blocks"), F.lit(SEED), F.col("number"), F.floor(F.col("slot") / F.col("blocks"))
        ).alias("block"),
    )
    slots = stored(slots, "mix_slots")
    used = slots.groupBy("number", "block").agg(F.count("*").alias("times"))

    placed = streams.join(
        plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).select("_row", "_key", "doc_id", "size", "source_size", "target", "number", "start")
    spans = placed.where("size > 0").select(
        "_row",
        "number",
        "start",
        "size",
        F.explode(
            F.sequence(
                F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
            )
        ).alias("block"),
    )
    low = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    high = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    times = F.coalesce("times", F.lit(0))
    taken = (
        spans.join(used, ["number", "block"], "left")
        .groupBy(F.col("_row").alias("_taken_row"))
        .agg(
            F.sum((high - low) * times).alias("taken"),
            F.transform(
                F.sort_array(F.collect_list(F.struct("block", times.alias("times")))), lambda b: b["times"]
            ).alias("times"),
        )
    )
    documents = placed.join(taken, F.col("_row") == F.col("_taken_row"), "left").select(
        "_key",
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.pmod("start", F.lit(block_words)).alias("lead"),
        "times",
    )
    return Mix(documents, slots)


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents as the mix takes them: a row for each pass that takes any of a text.

    The row's text holds just the words taken in that pass, in their order and
    with the white space before them; ``n_chars``, where present, is its length.
    Columns as given; documents that the mix leaves out are absent.
    """
    taken = (
        mix(docs, weights)
        .documents.where("taken > 0")
        .groupBy(F.col("_key").alias("_taken_key"))
        .agg(F.max_by(F.struct("lead", "times"), "taken").alias("_taken"))
    )
    joined = whole_rows(docs).join(taken, F.col("_key") == F.col("_taken_key"))
    times, text = F.col("_taken.times"), F.col("doc.text")
    passed = joined.withColumn("_pass", F.explode(F.sequence(F.lit(1).cast("long"), F.array_max(times))))
    # Each word with the white space before it.
    pieces = F.split(text, "(?<=[^ \\t-\\r])(?=[ \\t-\\r])")
    lead = F.col("_taken.lead")
    part = F.filter(
        pieces, lambda x, i: F.get(times, F.floor((lead + i) / BLOCK_WORDS).cast("int")) >= F.col("_pass")
    )
    passed = passed.select(
        F.col("doc")
        .withField("text", F.when(F.array_min(times) >= F.col("_pass"), text).otherwise(F.array_join(part, "")))
        .alias("doc")
    ).where("doc.text != ''")
    if "n_chars" in docs.columns:
        n_chars = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        passed = passed.select(F.col("doc").withField("n_chars", n_chars).alias("doc"))
    return passed.select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix takes, beside its source's size and target."""
    return mix(read_documents(spark, data_dir)).documents.select(
        "doc_id", "size", "source_size", "target", "taken"
    )
