"""Streaming jobs give the batch result however the input arrives and restarts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators import cleaning, evaluation, upsert
from flowlens.plans import detectors, flows, ingest
from flowlens.sources.tables import read_table
from flowlens.streaming import jobs


def _land(df, landing: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")


def _stream(spark, landing: str, schema: T.StructType):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _arrivals(df, order_col: str, parts: int):
    """Split a table into ``parts`` slices in ``order_col`` order."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("_slice") == i + 1).drop("_slice") for i in range(parts)]


def test_flow_ingest_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "flow_records")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    slices = _arrivals(raw, "ingest_ts", 4)
    for i in (0, 1):
        _land(slices[i], landing, f"part{i}")
    jobs.run_flow_ingest(_stream(spark, landing, raw.schema), out, ck)
    for i in (2, 3):
        _land(slices[i], landing, f"part{i}")
    _land(slices[0].limit(20), landing, "redelivered")
    jobs.run_flow_ingest(_stream(spark, landing, raw.schema), out, ck)
    jobs.run_flow_ingest(_stream(spark, landing, raw.schema), out, ck)
    got = spark.read.parquet(out)
    assert got.count() == raw.select("flow_id").distinct().count()
    assert _rows(got) == _rows(flows.dedupe_flows(spark, sf0001))


def test_incremental_ingest_writes_each_line_once(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "export_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for i, name in enumerate(files[:1]):
        _land(lines.where(F.col("file_name") == name), landing, f"f{i}")
    jobs.run_incremental_ingest(_stream(spark, landing, lines.schema), out, ck)
    for i, name in enumerate(files[1:], start=1):
        _land(lines.where(F.col("file_name") == name), landing, f"f{i}")
    _land(lines.where(F.col("file_name") == files[0]), landing, "again")
    jobs.run_incremental_ingest(_stream(spark, landing, lines.schema), out, ck)
    batch_path = f"{scratch}/batch"
    ingest.ingest_lines(lines, batch_path)
    typed = jobs.incremental_table(spark, out)
    assert typed.count() == typed.select("file_name", "line_no").distinct().count()
    assert _rows(typed) == _rows(ingest.typed_table(spark, batch_path))
    assert _rows(jobs.incremental_table(spark, out, "quarantine")) == _rows(ingest.quarantine_table(spark, batch_path))


def test_review_upsert_keeps_latest_even_when_it_arrives_first(spark, sf0001, scratch):
    reviews = read_table(spark, sf0001, "label_reviews")
    landing, table, ck = f"{scratch}/landing", f"{scratch}/labels", f"{scratch}/ck"
    newer, older = _arrivals(reviews, "reviewed_at", 2)[::-1]
    _land(newer, landing, "a_newer")
    jobs.run_review_upsert(_stream(spark, landing, reviews.schema), table, ck)
    _land(older, landing, "b_older")
    jobs.run_review_upsert(_stream(spark, landing, reviews.schema), table, ck)
    got = ingest.reviewed_labels(spark, sf0001, table)
    expected = ingest.review_label_upsert(spark, sf0001)
    assert _rows(got) == _rows(expected)
    again = upsert.upsert_latest(spark, table, ingest.usable_reviews(reviews), ingest.LABEL_KEYS,
                                 ingest.LABEL_ORDER, "again")
    assert again == 0


def test_windowed_counts_equal_batch_counts(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "flow_records")
    landing, out, late, ck = (f"{scratch}/{p}" for p in ("landing", "out", "late", "ck"))
    slices = _arrivals(raw, "ingest_ts", 3)
    _land(slices[0], landing, "p0")
    jobs.run_windowed_attack_counts(_stream(spark, landing, raw.schema), out, late, ck)
    _land(slices[1], landing, "p1")
    _land(slices[2], landing, "p2")
    jobs.run_windowed_attack_counts(_stream(spark, landing, raw.schema), out, late, ck)
    got = jobs.windowed_counts_table(spark, out)
    on_time = raw.where(~jobs.late_condition()).dropDuplicates(["flow_id"])
    expected = cleaning.clean_text(on_time).groupBy(
        F.timestamp_seconds(F.col("Stime") - F.pmod("Stime", F.lit(600))).alias("w"), "attack_cat").count()
    assert _rows(got) == _rows(expected)
    late_rows = spark.read.parquet(late)
    assert late_rows.count() == raw.where(jobs.late_condition()).count()


def test_detector_accuracy_stream_equals_batch(spark, sf0001, scratch):
    scores = read_table(spark, sf0001, "detector_scores")
    landing, table, ck = f"{scratch}/landing", f"{scratch}/latest", f"{scratch}/ck"
    for i, part in enumerate(_arrivals(scores, "scored_at", 3)):
        _land(part, landing, f"s{i}")
        jobs.run_latest_scores(_stream(spark, landing, scores.schema), table, ck)
    latest = upsert.read_latest(spark, table, jobs.SCORE_KEYS, jobs.SCORE_ORDER).join(detectors.flow_labels(spark, sf0001), "flow_id")
    scored = latest.where("p_attack IS NOT NULL").withColumn(
        "prediction", F.when(F.col("p_attack") >= 0.5, 1).otherwise(0))
    got = evaluation.accuracy(scored, "prediction", "label", ["detector"])
    assert _rows(got) == _rows(detectors.binary_accuracy(spark, sf0001))


def test_incremental_ingest_keeps_files_that_span_batches(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "export_lines")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for part in range(3):
        _land(lines.where(F.col("line_no") % 3 == part), landing, f"part{part}")
        if part != 1:  # a restart in between
            jobs.run_incremental_ingest(_stream(spark, landing, lines.schema), out, ck)
    ingest.ingest_lines(lines, f"{scratch}/batch")
    assert _rows(jobs.incremental_table(spark, out)) == _rows(ingest.typed_table(spark, f"{scratch}/batch"))


def test_long_flows_count_after_a_restart(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "flow_records").limit(400)
    early, long = raw.where("flow_id % 5 > 0"), raw.where("flow_id % 5 = 0").withColumn("Stime", F.col("Stime") - 21_600)
    early.write.parquet(f"{scratch}/flow_records.parquet")
    jobs.stream_windowed_attack_counts(spark, scratch)
    long.write.mode("append").parquet(f"{scratch}/flow_records.parquet")
    got = jobs.stream_windowed_attack_counts(spark, scratch)
    on_time = early.union(long).where(~jobs.late_condition()).dropDuplicates(["flow_id"])
    expected = cleaning.clean_text(on_time).groupBy(
        F.timestamp_seconds(F.col("Stime") - F.pmod("Stime", F.lit(600))).alias("w"), "attack_cat").count()
    assert _rows(got) == _rows(expected)


def test_upsert_appends_only_changes(spark, scratch):
    def rows(n, at):
        return spark.range(n).select("id", F.lit(at).alias("at"), F.lit("x").alias("v"))

    table = f"{scratch}/table"
    assert upsert.upsert_latest(spark, table, rows(1000, 1), ["id"], ["at"], "a") == 1000
    assert upsert.upsert_latest(spark, table, rows(40, 2), ["id"], ["at"], "b") == 40
    assert upsert.upsert_latest(spark, table, rows(40, 2), ["id"], ["at"], "b") == 40  # the same batch again
    assert upsert.upsert_latest(spark, table, rows(40, 2), ["id"], ["at"], "c") == 0
    assert spark.read.parquet(table).count() == 1040
    latest = upsert.read_latest(spark, table, ["id"], ["at"])
    assert {r["at"]: r["count"] for r in latest.groupBy("at").count().collect()} == {1: 960, 2: 40}


def test_labels_follow_new_flows(spark, sf0001, scratch):
    flows_table = read_table(spark, sf0001, "flow_records")
    ids = [r[0] for r in flows_table.select("flow_id").distinct().orderBy("flow_id").collect()]
    read_table(spark, sf0001, "label_reviews").write.parquet(f"{scratch}/label_reviews.parquet")
    flows_table.where(F.col("flow_id") <= ids[len(ids) // 2]).write.parquet(f"{scratch}/flow_records.parquet")
    assert ingest.review_label_upsert(spark, scratch).count() == len(ids) // 2 + 1
    flows_table.where(F.col("flow_id") > ids[len(ids) // 2]).write.mode("append").parquet(f"{scratch}/flow_records.parquet")
    assert _rows(ingest.review_label_upsert(spark, scratch)) == _rows(ingest.review_label_upsert(spark, sf0001))


def test_small_files_share_a_batch(spark, scratch):
    spark.range(100).repartition(5).write.parquet(f"{scratch}/numbers.parquet")
    batches = []
    query = (jobs.read_stream(spark, scratch, "numbers").writeStream.foreachBatch(lambda rows, _: batches.append(rows.count()))
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert batches == [100]
