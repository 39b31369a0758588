"""The model kept current from arriving log lines equals the one learned from all of them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from doorscope.plans import files
from doorscope.sources.tables import load
from doorscope.streaming import learning


def test_model_follows_uploads(spark, data_root, tmp_path):
    lines = load(spark, os.path.join(data_root, "odd"), "log_lines")
    newest = lines.agg(F.max("upload_id")).first()[0]
    paths = [r["path"] for r in lines.select("path").distinct().orderBy("path").limit(4).collect()]

    def again(path, number):
        """The file is uploaded again, as it was at its last upload."""
        own = lines.where(F.col("path") == path)
        last = own.agg(F.max("upload_id")).first()[0]
        return own.where(F.col("upload_id") == last).withColumn("upload_id", F.lit(newest + number).cast("long"))

    # Made up: one file comes again unchanged, one with a header that nobody knows, one as a header alone.
    unknown = again(paths[1], 2).withColumn("text", F.when(F.col("line_no") == 1, "a,b").otherwise(F.col("text")))
    later = again(paths[0], 1).unionByName(unknown).unionByName(again(paths[2], 3).where("line_no = 1"))
    half = F.pmod(F.xxhash64("upload_id", "line_no"), F.lit(2)) == 0
    # Each upload's lines are spread over several micro-batches, and some lines come twice.
    first, second = lines.where(half), lines.where(~half | (F.col("line_no") < 5)).unionByName(later)
    for part in (first, second):
        part.repartition(2).write.mode("append").parquet(f"{tmp_path}/in")
        found = learning.learn_cpts(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state", 1)
    lines.unionByName(later).write.parquet(f"{tmp_path}/all/log_lines.parquet")
    expected = files.learn_cpts_from_logs(spark, f"{tmp_path}/all")
    assert sorted(map(repr, found.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))
    assert found.agg(F.sum("count")).first()[0] > 100
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected").where(F.col("upload_id") == newest + 2).collect()
    assert [r["path"] for r in rejected] == [paths[1]]
    tables = spark.read.text(f"{tmp_path}/out/cpts").groupBy("file").count().collect()
    assert sorted(r["count"] for r in tables) == [3, 7, 17]
