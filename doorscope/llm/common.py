"""Shared pieces of the corpus operators: tables, words, document keys and stored intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.session import job_dir
from doorscope.sources.tables import load

__all__ = ["SPACE", "by_merge", "document_key", "load", "sampled", "stored", "whole_rows", "words"]

#: Runs of the characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = "[ \\t-\\r]+"


def words(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def document_key(docs: DataFrame) -> Column:
    """Digest of a document's id, source and text: equal only for rows repeated in all three."""
    parts = [docs["doc_id"].cast("string"), docs["source"], docs["text"]]
    return F.md5(F.concat_ws("\x1f", *[F.coalesce(p, F.lit("\x00")) for p in parts]))


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc`` beside its key ``_key``, so that no column's name can clash."""
    return docs.select(document_key(docs).alias("_key"), F.struct("*").alias("doc"))


def by_merge(df: DataFrame) -> DataFrame:
    """``df``, whose next join is a sort-merge join.

    For joins whose two sides both grow with the corpus: Spark takes stored tables for
    as small as their compressed files and would build them whole in the driver to broadcast them.
    """
    return df.hint("merge")


def sampled(rows: DataFrame, key: str, size: int, total: int) -> DataFrame:
    """``size`` of about ``total`` rows: those with the smallest hashes of their key, in that order.

    Rows beyond twice the share that is needed are left out before the sort, so
    no task gets more of them as the table grows.
    """
    if total > 2 * size + 1000:
        share = (2 * size + 1000) / total
        rows = rows.where(F.xxhash64(key) < F.lit(int(share * 2**64) - 2**63))
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the session's shared checkpoint folder and read it back.

    This cuts lineage: a lost executor costs at most the tasks that follow, and
    work above the table is never done twice.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents")
