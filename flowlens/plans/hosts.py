"""Jobs that follow hosts over time: attack incidents per source, and counters of recent connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators import cleaning
from flowlens.operators.counting import with_position
from flowlens.plans.flows import CLEAN_FLOWS_CTE, raw_flows
from flowlens.workspace import materialize

#: Longest silence within an incident, in seconds.
SILENCE = 1800
#: Flows that the connection counters look at, the counted one included, and flows that one group of windows holds.
RECENT, BLOCK = 100, 50_000
#: Counters and the columns in which recent flows must agree.
COUNTERS = {
    "ct_srv_src": ("service", "srcip"), "ct_srv_dst": ("service", "dstip"), "ct_dst_ltm": ("dstip",), "ct_src_ltm": ("srcip",),
    "ct_src_dport_ltm": ("srcip", "dsport"), "ct_dst_sport_ltm": ("dstip", "sport"), "ct_dst_src_ltm": ("srcip", "dstip"),
}


def linked_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """``periods`` (with low and high) and ``first``: the earliest start that each is linked to within its group."""
    order = Window.partitionBy(*keys).orderBy("low", "high")
    reach = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("low") > reach + SILENCE), F.col("low"))
    return periods.withColumn("opens", opens).withColumn("first", F.max("opens").over(order)).drop("opens")


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack flows of each source host grouped into incidents, with at most half an hour of silence within one.

    Flows are first reduced to one period per source and second, these are linked within a day, and the periods
    found there across days.  So no task holds more of a busy host than the seconds of a day, or its periods.
    """
    flows = cleaning.clean_text(raw_flows(spark, data_dir).where(F.col("attack_label") == 1), ["attack_cat"])
    flows = cleaning.drop_copies(flows.select("flow_id", "srcip", "dstip", "attack_cat", F.col("Stime").alias("low"),
                                              F.greatest("Stime", "Ltime").alias("high")))
    day = F.floor(F.col("low") / 86_400)
    seconds = materialize(linked_periods(flows.groupBy("srcip", "low").agg(F.max("high").alias("high")).withColumn("day", day), "srcip", "day"))
    periods = seconds.groupBy("srcip", "day", "first").agg(F.max("high").alias("high")).withColumnRenamed("first", "low")
    starts = linked_periods(periods, "srcip").select("srcip", "day", F.col("low").alias("first"), F.col("first").alias("started_at"))
    placed = flows.join(seconds.join(starts, ["srcip", "day", "first"]).select("srcip", "low", "started_at"), ["srcip", "low"])
    return placed.groupBy("srcip", "started_at").agg(
        F.max("high").alias("ended_at"), F.count("*").alias("flows"), F.count_distinct("dstip").alias("targets"),
        F.sort_array(F.collect_set("attack_cat")).alias("categories"))


def recompute_connection_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the 100 latest flows agree with each flow in source, target, service or port.

    Flows are numbered in order of their last packet and cut into blocks.  Each block also holds the 99 flows before
    it, so blocks are counted apart and a busy host is no larger than a block.
    """
    columns = sorted({c for keys in COUNTERS.values() for c in keys})
    flows = with_position(cleaning.drop_copies(raw_flows(spark, data_dir).select("flow_id", "Ltime", *columns)), "Ltime", "flow_id")
    own = F.floor(F.col("position") / BLOCK)
    needed = F.floor((F.col("position") + RECENT - 1) / BLOCK)
    blocks = flows.withColumn("own", own).withColumn("block", F.explode(F.sequence("own", needed))).repartition("block")
    counts = {name: F.count("*").over(Window.partitionBy("block", *keys).orderBy("position").rangeBetween(1 - RECENT, 0)).cast("int")
              for name, keys in COUNTERS.items()}
    return blocks.withColumns(counts).where(F.col("own") == F.col("block")).select("flow_id", *COUNTERS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ATTACK_INCIDENTS_SQL = f"""WITH {CLEAN_FLOWS_CTE},
f AS (SELECT DISTINCT r.flow_id, r.srcip, r.dstip, c.attack_cat, r.Stime AS low, greatest(r.Stime, r.Ltime) AS high
      FROM flow_records r JOIN clean c USING (flow_id) WHERE r.attack_label = 1),
o AS (SELECT *, coalesce(low > {SILENCE} + max(high) OVER (
      PARTITION BY srcip ORDER BY low, high, flow_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM f),
n AS (SELECT *, count_if(opens) OVER (PARTITION BY srcip ORDER BY low, high, flow_id ROWS UNBOUNDED PRECEDING) AS incident FROM o)
SELECT srcip, min(low) AS started_at, max(high) AS ended_at, count(*) AS flows, count(DISTINCT dstip) AS targets,
       list_sort(list(DISTINCT attack_cat)) AS categories
FROM n GROUP BY srcip, incident"""

RECOMPUTE_CONNECTION_COUNTERS_SQL = """WITH f AS (SELECT DISTINCT flow_id, Ltime, srcip, sport, dstip, dsport, service FROM flow_records),
p AS (SELECT *, row_number() OVER (ORDER BY Ltime, flow_id) AS position FROM f)
SELECT flow_id, """ + ", ".join(
    f"CAST(count(*) OVER (PARTITION BY {', '.join(keys)} ORDER BY position RANGE BETWEEN {RECENT - 1} PRECEDING AND CURRENT ROW) AS INTEGER) AS {name}"
    for name, keys in COUNTERS.items()) + " FROM p"
