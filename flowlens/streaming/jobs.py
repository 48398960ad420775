"""Structured Streaming jobs over arriving flow records, score messages, reviews and exports.

Each ``run_*`` function takes a streaming DataFrame and output and checkpoint
locations, and runs until the input available now is consumed; it can be stopped
and started again at any point and resumes from its checkpoint.  Sinks are either
Spark's file sink (exactly once through its commit log) or ``foreachBatch``
writers that are idempotent per batch id, so a batch replayed after a crash
changes nothing.

The ``stream_*`` functions of (spark, data_dir) read the input tables as file
streams and keep their outputs and checkpoints in the workspace.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens import schema
from flowlens.operators import cleaning, evaluation, upsert
from flowlens.plans import detectors, ingest, training
from flowlens.plans.detectors import BINARY_ACCURACY_SQL
from flowlens.plans.flows import CLEAN_FLOWS_CTE, DEDUPE_FLOWS_SQL
from flowlens.plans.ingest import INGEST_EXPORT_LINES_SQL, REVIEW_LABEL_UPSERT_SQL
from flowlens.sources import export_lines as lines_io
from flowlens.sources.tables import read_table
from flowlens.workspace import job_path

# A flow reaching the collector more than this long after its last packet is late.
LATE_AFTER_SECONDS = 3600
WINDOW_SECONDS = 600
#: Bytes of files that a batch reads.  Each batch has a fixed cost, which one file alone may not be worth.
BATCH_BYTES = 1_000_000_000


def read_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet table ``name`` of ``data_dir`` (a file or a folder of files).

    A batch takes as many of the files that have arrived as ``batch_bytes`` holds, but at least one.
    """
    batch_schema = read_table(spark, data_dir, name).schema
    return (spark.readStream.schema(batch_schema).option("basePath", data_dir).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{data_dir.rstrip('/')}/{name}.parquet*"))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- flow ingest


def run_flow_ingest(flows: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean arriving flow records and append each flow_id's first delivery to ``out``.

    The set of flow_ids already written lives in the query's state store, so a
    repeat is dropped however late it arrives, across restarts.
    """
    first = cleaning.clean_flows(flows).dropDuplicates(["flow_id"])
    writer = (first.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    query = _start(writer, available_now)
    if available_now:
        _finish(query)
    return query


def stream_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flow records in, clean them, drop repeat deliveries and append to a flow table."""
    out = job_path(spark, data_dir, "stream", "flows")
    run_flow_ingest(read_stream(spark, data_dir, "flow_records"), out,
                    job_path(spark, data_dir, "stream", "checkpoints", "flows"))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- windowed counts


def late_condition() -> F.Column:
    return F.unix_micros(F.col("ingest_ts")) > (F.col("Ltime") + LATE_AFTER_SECONDS) * 1_000_000


def run_windowed_attack_counts(flows: DataFrame, out: str, late_out: str, checkpoint: str, available_now: bool = True) -> None:
    """Count on-time flows per 10-minute window of start time and cleaned category.

    Each batch adds its own counts to ``out``, as a partition that a replay of the batch overwrites.  So counts are
    published while the stream runs, and a flow of any length still counts in its window.  Repeats of
    a flow_id are dropped by the query's state, across restarts.  Late rows go to ``late_out`` instead.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        start = F.timestamp_seconds(F.col("Stime") - F.pmod(F.col("Stime"), F.lit(WINDOW_SECONDS)))
        counts = cleaning.clean_text(batch, ["attack_cat"]).groupBy(start.alias("window_start"), "attack_cat").agg(F.count("*").alias("flows"))
        (counts.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out))

    on_time = flows.where(~late_condition()).select("flow_id", "Stime", "attack_cat").dropDuplicates(["flow_id"])
    late = cleaning.clean_flows(flows.where(late_condition()))
    queries = [
        _start(on_time.writeStream.foreachBatch(count).option("checkpointLocation", f"{checkpoint}/counts"), available_now),
        _start(late.writeStream.format("parquet").option("path", late_out)
               .option("checkpointLocation", f"{checkpoint}/late").outputMode("append"), available_now),
    ]
    if available_now:
        for q in queries:
            _finish(q)


def windowed_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """Counts per window and category over all batches so far."""
    counts = upsert.read_if_exists(spark, out)
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp, attack_cat string, flows bigint")
    return counts.groupBy("window_start", "attack_cat").agg(F.sum("flows").alias("flows"))


def stream_windowed_attack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-window attack counts of on-time flows; late rows written aside."""
    out = job_path(spark, data_dir, "stream", "window_counts")
    run_windowed_attack_counts(read_stream(spark, data_dir, "flow_records"), out, job_path(spark, data_dir, "stream", "late_flows"),
                               job_path(spark, data_dir, "stream", "checkpoints", "window_counts"))
    return windowed_counts_table(spark, out)


# ---------------------------------------------------------------- review upsert

#: Batches after which a stream compacts the table it keeps up to date.
COMPACT_EVERY = 100


def merge_batch(table: str, rows: DataFrame, keys: list[str], order: list[str], batch_id: int) -> None:
    """Merge one batch into a keep-the-latest table, and compact the table now and then."""
    upsert.upsert_latest(rows.sparkSession, table, rows, keys, order, str(batch_id))
    if (batch_id + 1) % COMPACT_EVERY == 0:
        upsert.compact(rows.sparkSession, table, keys, order)


def run_review_upsert(reviews: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of arriving reviews into the table of verdicts at ``table``.

    The merge keeps the greatest (reviewed_at, review_id) per flow, so an older
    review arriving later loses, and a replayed batch changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, ingest.usable_reviews(batch), ingest.LABEL_KEYS, ingest.LABEL_ORDER, batch_id)

    query = _start(reviews.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint),
                   available_now)
    if available_now:
        _finish(query)
    return query


def stream_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply analyst verdicts to the flow labels as they arrive."""
    table = job_path(spark, data_dir, "stream", "verdicts")
    run_review_upsert(read_stream(spark, data_dir, "label_reviews"), table,
                      job_path(spark, data_dir, "stream", "checkpoints", "verdicts"))
    return ingest.reviewed_labels(spark, data_dir, table)


# ---------------------------------------------------------------- scoring


def run_flow_scoring(flows: DataFrame, encoding: PipelineModel, model, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Score the first delivery of each arriving test-side flow with a loaded model."""
    held_out = training.with_split(cleaning.clean_flows(flows)).where(F.col("split") == "test").drop("split")
    first = held_out.dropDuplicates(["flow_id"])
    scores = training.score_test_flows(encoding, model, first)
    writer = (scores.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    query = _start(writer, available_now)
    if available_now:
        _finish(query)
    return query


def stream_flow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving held-out flows with the saved binary detector (loaded once)."""
    encoding, model = training.saved_detector(spark, data_dir)
    out = job_path(spark, data_dir, "stream", "scores")
    run_flow_scoring(read_stream(spark, data_dir, "flow_records"), encoding, model, out,
                     job_path(spark, data_dir, "stream", "checkpoints", "scores"))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- detector accuracy

SCORE_KEYS = ["flow_id", "detector"]
SCORE_ORDER = ["scored_at", "score_id"]
SCORE_COLUMNS = ["flow_id", "detector", "scored_at", "score_id", "p_attack", "predicted_cat"]


def run_latest_scores(scores: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest score per (flow_id, detector) in ``table`` as messages arrive."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch.select(*SCORE_COLUMNS), SCORE_KEYS, SCORE_ORDER, batch_id)

    query = _start(scores.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint),
                   available_now)
    if available_now:
        _finish(query)
    return query


def stream_detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each detector over its latest streamed scores, joined to flow labels."""
    table = job_path(spark, data_dir, "stream", "latest_scores")
    run_latest_scores(read_stream(spark, data_dir, "detector_scores"), table,
                      job_path(spark, data_dir, "stream", "checkpoints", "latest_scores"))
    stored = upsert.read_latest(spark, table, SCORE_KEYS, SCORE_ORDER)
    if stored is None:
        return spark.createDataFrame([], "detector string, rows bigint, accuracy double, error double")
    latest = stored.join(detectors.flow_labels(spark, data_dir), "flow_id")
    scored = latest.where(F.col("p_attack").isNotNull()).withColumn(
        "prediction", F.when(F.col("p_attack") >= 0.5, 1).otherwise(0))
    return evaluation.accuracy(scored, "prediction", "label", ["detector"])


# ---------------------------------------------------------------- incremental export ingest


def run_incremental_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest arriving export lines batch by batch into a classified line table.

    Each batch writes its own ``batch_id`` partition of ``lines`` (classified and
    typed, sub-partitioned by kind) and of ``ledger`` (the files it ingested), with
    dynamic overwrite, so a replayed batch rewrites the same partitions.  A line is
    skipped only if an earlier batch stored the same line of the same file.  The ledger
    names the batches that may hold it, so only their lines are read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.persist()
        ledger = upsert.read_if_exists(spark, f"{out}/ledger")
        if ledger is not None:
            earlier = ledger.where(F.col("batch_id") < batch_id).join(new.select("file_name").distinct(), "file_name")
            batches = [r[0] for r in earlier.select("batch_id").distinct().collect()]
            if batches:
                seen = spark.read.parquet(f"{out}/lines").where(F.col("batch_id").isin(batches))
                new = new.join(seen.select("file_name", "line_no").distinct(), ["file_name", "line_no"], "left_anti")
        classified = lines_io.classify_lines(lines_io.distinct_lines(new))
        (classified.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "kind").parquet(f"{out}/lines"))
        (new.select("file_name").distinct().withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/ledger"))
        batch.unpersist()

    query = _start(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                   available_now)
    if available_now:
        _finish(query)
    return query


def incremental_table(spark: SparkSession, out: str, name: str = "typed") -> DataFrame:
    """The ingested ``typed`` rows or ``quarantine`` lines so far."""
    table = upsert.read_if_exists(spark, f"{out}/lines")
    if table is None:
        cols = ("file_name string, line_no bigint, line string, reason string" if name == "quarantine"
                else ", ".join(["file_name string", "line_no bigint"] +
                               [f"`{n}` {k}" for n, k in schema.EXPORT_FIELDS]))
        return spark.createDataFrame([], cols)
    return lines_io.quarantined(table) if name == "quarantine" else lines_io.typed_rows(table)


def incremental_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export lines incrementally with durable progress; returns the typed table."""
    out = job_path(spark, data_dir, "stream", "exports")
    run_incremental_ingest(read_stream(spark, data_dir, "export_lines"), out,
                           job_path(spark, data_dir, "stream", "checkpoints", "exports"))
    return incremental_table(spark, out)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Once all input has arrived, each stream's table equals a batch result.

STREAM_FLOW_INGEST_SQL = DEDUPE_FLOWS_SQL
STREAM_REVIEW_UPSERT_SQL = REVIEW_LABEL_UPSERT_SQL
STREAM_DETECTOR_ACCURACY_SQL = BINARY_ACCURACY_SQL
INCREMENTAL_INGEST_RESTART_SQL = INGEST_EXPORT_LINES_SQL

STREAM_WINDOWED_ATTACK_COUNTS_SQL = f"""WITH {CLEAN_FLOWS_CTE},
raw AS (SELECT DISTINCT flow_id, Stime, Ltime, ingest_ts FROM flow_records),
on_time AS (SELECT DISTINCT r.flow_id, r.Stime, c.attack_cat FROM raw r JOIN clean c USING (flow_id)
            WHERE epoch_us(r.ingest_ts) <= (r.Ltime + 3600) * 1000000)
SELECT to_timestamp(Stime - Stime % 600) AS window_start, attack_cat, count(*) AS flows
FROM on_time GROUP BY ALL"""
