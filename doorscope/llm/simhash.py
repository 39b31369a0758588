"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles. Documents whose fingerprints differ in at most ``radius`` bits
are linked, and linked documents form groups.

Candidates come from masks. Every bit position gets one of the 2**(radius+1)
vectors over {0, 1}; a mask keeps the positions whose vector has an odd product
with the mask's own non-zero vector. For any ``radius`` positions some mask
drops them all, so two fingerprints within the radius agree under that mask:
no pair is missed.

Only distinct fingerprints are posted, so exact copies cost nothing. A bucket
too large for one task is cut into blocks, and every pair of blocks is searched
on its own; each search returns a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from doorscope.llm.common import by_merge, document_key, read_documents, stored, whole_rows
from doorscope.llm.components import connected

SHINGLE = 4
RADIUS = 4
SEED = 42
#: Fingerprints of one bucket that are searched together; larger buckets are cut.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text as a signed integer; 0 for null and for texts without words.

    Words are separated by ASCII white space and A-Z counts as a-z. A text with
    fewer words than a shingle is one shingle of its own.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(found))
    spans = zip(starts[: len(found) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = b"".join([xxh64_digest(joined[i:j], SEED) for i, j in spans])
    total, count = np.zeros(64, np.int64), len(hashes) // 8
    for at in range(0, len(hashes), 8 * 255 * 64):  # sums of 255 bits fit a byte
        bits = np.unpackbits(np.frombuffer(hashes[at : at + 8 * 255 * 64], np.uint8)).reshape(-1, 64)
        for k in range(0, len(bits), 255):
            total += np.add.reduce(bits[k : k + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * total > count).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks over 64 bits such that any ``radius`` positions are all dropped by one of them."""
    size = 2 ** (radius + 1)
    vectors = [(position * 5 + 3) % size for position in range(64)]
    return [
        sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size)
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _forest(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever members lie within the radius of each other, one per joined member."""
    left, links = members, []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            near = np.bitwise_count((left ^ front[-1]).view(np.uint64)) <= radius
            at = front.pop()
            if near.any():
                reached, left = left[near], left[~near]
                links += [(int(at), int(x)) for x in reached]
                front += list(reached)
    return links


def _search(radius: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches sorted by cell; a cell may go on in the next batch."""
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cell = batch["cell"].to_numpy()
            cuts = np.flatnonzero(cell[1:] != cell[:-1]) + 1
            rest = batch.iloc[cuts[-1] if len(cuts) else 0 :]
            yield links(batch["fingerprint"].to_numpy(), np.concatenate(([0], cuts)))
        if rest is not None:
            yield links(rest["fingerprint"].to_numpy(), np.array([0, len(rest)]))

    def links(members: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
        found = []
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if j - i == 2:
                a, b = int(members[i]), int(members[i + 1])
                if ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count() <= radius:
                    found.append((a, b))
            elif j - i > 2:
                found += _forest(members[i:j], radius)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return search


def near_links(distinct: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits; ``distinct`` has each once.

    Not every close pair is listed, but whatever is connected by close pairs is
    connected by the links.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    posted = distinct.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("bucket")
    )
    shared = (
        posted.groupBy(F.col("mask").alias("m"), F.col("bucket").alias("k"))
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    cells = (
        by_merge(posted)
        .join(shared, (F.col("mask") == F.col("m")) & (F.col("bucket") == F.col("k")))
        .select("fingerprint", "mask", "bucket", own.alias("own"), blocks.alias("blocks"))
        .select(
            "fingerprint",
            "mask",
            "bucket",
            "own",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
        )
        .select(
            F.xxhash64("mask", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            "fingerprint",
        )
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInPandas(_search(radius), "a long, b long")
        .distinct()
    )


def group(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE) -> DataFrame:
    """Group near duplicates: ``_key`` (see ``document_key``), doc_id, fingerprint (long), component_id.

    component_id is the smallest doc_id of the group. A null doc_id stays in the
    result and names a group only if the group has no other. Texts without
    words share fingerprint 0 and are grouped by it. One row per input row.
    """
    marked = stored(
        docs.select(
            document_key(docs).alias("_key"),
            docs["doc_id"].alias("doc_id"),
            fingerprint_column(docs["text"], shingle).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = connected(near_links(distinct.select("fingerprint"), radius))
    # Only groups of several fingerprints need a common name; a large one is named in many tasks.
    rooted = stored(
        by_merge(distinct).join(roots, F.col("fingerprint") == F.col("node")).select("fingerprint", "first", "root"), "rooted_fingerprints"
    )
    named = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "group_names")
    alone = by_merge(distinct).join(rooted.select("fingerprint"), "fingerprint", "left_anti").select("fingerprint", "first")
    together = by_merge(rooted).join(named, "root").select("fingerprint", "component_id")
    names = alone.union(together).toDF("known", "component_id")
    return by_merge(marked).join(names, F.col("fingerprint") == F.col("known")).drop("known")


def keep_one(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Texts without words are not copies of anything and all stay. Rows repeated
    in id, source and text are copies too, and one of them stays.
    """
    grouped = group(docs, radius, shingle)
    first = grouped.where(
        F.col("doc_id").eqNullSafe(F.col("component_id")) | (F.col("fingerprint") == 0)
    )
    first = first.select(F.col("_key").alias("_first")).distinct()
    chosen = by_merge(whole_rows(docs)).join(first, F.col("_key") == F.col("_first"), "left_semi")
    return chosen.dropDuplicates(["_key"]).select("doc.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    return group(read_documents(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
