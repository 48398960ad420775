"""Keep-the-latest tables: what a batch reads, and compaction."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.operators import upsert
from flowlens.plans import ingest
from flowlens.sources.tables import read_table
from flowlens.streaming import jobs


def rows(spark, ids, at):
    return spark.createDataFrame([(i, at, f"v{at}") for i in ids], "id long, at long, v string")


def latest(spark, table):
    return sorted(tuple(r) for r in upsert.read_latest(spark, table, ["id"], ["at"]).collect())


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, scratch):
    table = f"{scratch}/table"
    upsert.upsert_latest(spark, table, rows(spark, range(2000), 1), ["id"], ["at"], "a")
    few = rows(spark, [5, 77], 2)
    read = upsert.touched_buckets(spark.read.parquet(table), few, ["id"], upsert.BUCKETS)
    assert {5, 77} <= {r["id"] for r in read.collect()}
    files = [r[0] for r in read.select(F.input_file_name()).distinct().collect()]
    assert len(files) <= 2 < spark.read.parquet(table).select(upsert.BUCKET).distinct().count()


def test_compaction_keeps_the_latest_versions(spark, scratch, monkeypatch):
    table = f"{scratch}/table"
    upsert.compact(spark, table, ["id"], ["at"])  # no table yet
    upsert.upsert_latest(spark, table, rows(spark, range(300), 1), ["id"], ["at"], "0")
    upsert.upsert_latest(spark, table, rows(spark, range(0, 300, 2), 2), ["id"], ["at"], "1")
    before = latest(spark, table)
    monkeypatch.setattr(upsert, "BUCKET_KEYS", 5)
    upsert.compact(spark, table, ["id"], ["at"])
    folder, buckets = upsert.current_folder(spark, table)
    assert buckets == 60 and spark.read.parquet(folder).count() == 300
    assert latest(spark, table) == before
    # The last batch arrives again, then a newer one and an older one.
    assert upsert.upsert_latest(spark, table, rows(spark, range(0, 300, 2), 2), ["id"], ["at"], "1") == 0
    assert upsert.upsert_latest(spark, table, rows(spark, [7, 1000], 3), ["id"], ["at"], "2") == 2
    assert upsert.upsert_latest(spark, table, rows(spark, [7], 1), ["id"], ["at"], "3") == 0
    assert latest(spark, table) == sorted([r for r in before if r[0] != 7] + [(7, 3, "v3"), (1000, 3, "v3")])


def test_tables_without_buckets_are_taken_over(spark, scratch):
    table = f"{scratch}/table"
    rows(spark, range(50), 1).withColumn("batch", F.lit("old")).write.partitionBy("batch").parquet(table)
    assert upsert.upsert_latest(spark, table, rows(spark, [3, 60], 2), ["id"], ["at"], "new") == 2
    assert latest(spark, table) == sorted([(i, 1, "v1") for i in range(50) if i != 3] + [(3, 2, "v2"), (60, 2, "v2")])


def test_a_stream_compacts_its_table(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 1)
    reviews = read_table(spark, sf0001, "label_reviews")
    reviews.write.parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(reviews.schema).parquet(f"{scratch}/landing")
    jobs.run_review_upsert(stream, f"{scratch}/verdicts", f"{scratch}/checkpoint")
    assert upsert.current_folder(spark, f"{scratch}/verdicts")[0] != f"{scratch}/verdicts"
    stored = upsert.read_latest(spark, f"{scratch}/verdicts", ingest.LABEL_KEYS, ingest.LABEL_ORDER)
    expected = ingest.usable_reviews(reviews).select(stored.columns)
    assert stored.exceptAll(expected).count() == expected.exceptAll(stored).count() == 0
