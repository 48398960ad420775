"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Jaccard distance is a metric, so pivots can divide documents into Voronoi cells that are joined one by
one: with links up to distance r, a document also belongs to every cell whose pivot is at most 2r further
than its nearest.  Unrelated texts all lie at distance 1 from each other and from any pivot, where cells
cannot part them.  So regions are first drawn by shared rare shingles, and pivots divide each region.

A large region is joined in blocks.  Some of its documents are pivots that every block holds, and what is linked
through them needs no further comparison: only documents that this leaves apart meet the other blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlens.llm.components import connected_components
from flowlens.llm.shingles import shingle_set
from flowlens.llm.texts import read_documents, with_text_columns
from flowlens.workspace import materialize

#: Documents link when 100 * intersection >= LINK * union.
LINK = 80
#: Smallest hashes of a set that stand for it while regions are drawn, and how many of them two linked
#: documents share at least.  A linked pair shares fewer with a probability under 1e-11.
SKETCH, SHARED = 64, 24
#: Documents of a region that one task holds from each of at most two blocks, and pivots of a region of several blocks.
BLOCK, SHARED_PIVOTS = 500, 16
#: Documents that are compared directly, and pivots that divide more.
LEAF, PIVOTS = 100, 8


def intersections(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sorted sets."""
    counts = np.zeros((len(rows), len(columns)), np.float32)
    known, at = np.unique(np.concatenate(rows), return_inverse=True)
    row_of = np.repeat(np.arange(len(rows)), [len(s) for s in rows])
    values = np.concatenate(columns)
    column_of = np.repeat(np.arange(len(columns)), [len(s) for s in columns])
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = known[place] == values
    place, column_of = place[hit], column_of[hit]
    for first in range(0, len(known), 4096):  # a bounded part of the shingles at a time
        left, right = np.zeros((len(rows), 4096), np.float32), np.zeros((4096, len(columns)), np.float32)
        here, there = (at >= first) & (at < first + 4096), (place >= first) & (place < first + 4096)
        left[row_of[here], at[here] - first] = 1
        right[place[there] - first, column_of[there]] = 1
        counts += left @ right
    return counts


def cell_links(sets: list[np.ndarray], members: np.ndarray) -> Iterator[tuple[int, int]]:
    """All links among ``members``, which ascend in set size; only sizes that allow a link are compared."""
    sizes = np.array([len(sets[m]) for m in members])
    for first in range(0, len(members), 64):
        rows = members[first:first + 64]
        end = int(np.searchsorted(sizes, 100 * sizes[first:first + 64][-1] / LINK, "right"))
        shared = intersections([sets[m] for m in rows], [sets[m] for m in members[first:end]])
        union = sizes[first:first + 64][:, None] + sizes[first:end][None, :] - shared
        for i, j in zip(*np.nonzero(100 * shared >= LINK * union), strict=True):
            if i < j:
                yield int(rows[i]), int(members[first + j])


def metric_links(sets: list[np.ndarray], members: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links among ``members`` by Voronoi cells, divided again until a cell is small or stops shrinking.

    The cells hold every linked pair at least once.
    """
    if len(members) > LEAF:
        pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
        shared = intersections([sets[p] for p in pivots], [sets[m] for m in members])
        sizes = np.array([len(sets[m]) for m in members])
        distance = 1 - shared / (np.array([len(sets[p]) for p in pivots])[:, None] + sizes - shared)
        window = distance.min(axis=0) + 2 * (1 - LINK / 100) + 1e-6
        cells = [members[row <= window] for row in distance]
        if sum(len(c) ** 2 for c in cells) < len(members) ** 2:
            for cell in cells:
                yield from metric_links(sets, cell)
            return
    yield from cell_links(sets, members)


def spanning_links(links: Iterator[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Each member with the first of its component, where they differ."""
    parent = list(range(size))

    def root(a: int) -> int:
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        return a

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [(a, root(a)) for a in range(size) if root(a) != a]


def shingled(docs: DataFrame, key: str, text: str) -> DataFrame:
    """id, n_shingles, digest of the whole set (null if empty) and its sketch."""
    def measure(texts):
        sets = [shingle_set(t) for t in texts]
        return [[len(s) for s in sets],
                [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                [s[:SKETCH].view(np.int64) for s in sets]]

    keyed = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return with_text_columns(keyed, measure, "n_shingles long, digest binary, sketch array<long>", "text", carry=["id"])


def candidate_edges(sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all documents which may link, from their sketches (id, n_shingles, sketch).

    Two linked documents share at least a known number of sketch hashes.  So they still share one after
    each has dropped its most frequent hashes, one fewer than that number.  All documents that keep a hash
    are connected through the smallest of them, its hub.  A document has many hubs, which near copies share, so it
    is connected with the smallest one only, and its other hubs with that.

    Spark takes an array for a single value when it estimates sizes.  So it must be told not to broadcast hashes.
    """
    hashes = sketches.select("id", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("hash"))
    frequent = hashes.groupBy("hash").agg(F.count("*").alias("documents")).where("documents > 1")
    least = F.when(100 * SKETCH >= 125 * F.col("n_shingles"), F.ceil(F.col("n_shingles") * LINK / 100)).otherwise(SHARED)
    own = Window.partitionBy("id")
    kept = (hashes.join(frequent.hint("merge"), "hash")
            .withColumns({"rank": F.row_number().over(own.orderBy("documents", "hash")), "common": F.count("*").over(own)})
            .where(F.col("size") - F.col("common") + F.col("rank") <= F.col("size") - least + 1)
            .select("hash", "id"))
    kept = materialize(kept)
    hubs = kept.groupBy("hash").agg(F.min("id").alias("hub"), F.count("*").alias("documents")).where("documents > 1")
    found = (kept.join(hubs.hint("merge"), "hash").where("id <> hub").groupBy("id")
             .agg(F.min("hub").alias("b"), F.collect_set("hub").alias("hubs")))
    return found.select(F.explode(F.array_append("hubs", F.col("id"))).alias("a"), "b").where("a <> b").distinct()


def region_sets(docs: DataFrame, regions: DataFrame, key: str, text: str) -> DataFrame:
    """Shingle sets of the documents in ``regions`` (node, id, digest, region): node, region, documents (its size), shingles."""
    def measure(texts):
        packed = [shingle_set(t).tobytes() for t in texts]
        return [packed, [hashlib.blake2b(p, digest_size=16).digest() for p in packed]]

    sizes = regions.groupBy("region").agg(F.count("*").alias("documents"))
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    members = texts.join(regions.join(sizes, "region"), "id")
    sets = with_text_columns(members, measure, "shingles binary, found binary", "text", carry=["node", "digest", "region", "documents"])
    return sets.where("found = digest").select("node", "region", "documents", "shingles")  # not another row with the same id


def linked_labels(meeting: DataFrame) -> DataFrame:
    """Pairs (a, b) of labels that links connect within each group (region, low, high) of labelled sets.

    No group returns more pairs than it has labels, however many links it holds.
    """
    def join(table: pa.Table) -> pa.Table:
        rows = {node: (label, np.frombuffer(packed, np.uint64))
                for node, label, packed in zip(*(table.column(c).to_pylist() for c in ("node", "label", "shingles")), strict=True)}
        labels, found = zip(*rows.values(), strict=True)
        names = sorted(set(labels))
        if len(names) > 1:
            at = np.searchsorted(names, labels)
            order = np.argsort([len(s) for s in found], kind="stable")
            pairs = spanning_links(((at[a], at[b]) for a, b in metric_links(found, order)), len(names))
        else:
            pairs = []
        return pa.table({"a": pa.array([names[a] for a, _ in pairs], pa.int64()), "b": pa.array([names[b] for _, b in pairs], pa.int64())})

    return meeting.select("region", "low", "high", "node", "label", "shingles").groupBy("region", "low", "high").applyInArrow(join, "a long, b long")


def block_of(blocks: str) -> Column:
    """Block of a document among so many."""
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def join_regions(sets: DataFrame) -> DataFrame:
    """Component of every document that links with another in its region: node, component (the smallest node).

    First each block is joined with itself and with the region's pivots.  Then a region's largest component is done
    with: its documents meet only the others, in pairs of blocks, and these meet each other.  So a group of near
    copies costs as much as it has documents; only documents that share much and yet do not link cost more.
    """
    blocks = F.ceil(F.col("documents") / BLOCK).cast("int")
    pivot = F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("documents") / SHARED_PIVOTS)) == 0
    everywhere = F.when((F.col("blocks") > 1) & pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block_of("blocks")))
    first = sets.withColumn("blocks", blocks).withColumn("low", F.explode(everywhere)).withColumns({"high": F.col("low"), "label": F.col("node")})
    components = connected_components(linked_labels(first))

    large = sets.where(F.col("documents") > BLOCK).select("node", "region")
    labelled = materialize(large.join(components, "node", "left").select("node", "region", F.coalesce("component", "node").alias("label")))
    parts = labelled.groupBy("region", "label").agg(F.count("*").alias("size"))
    split = (parts.groupBy("region").agg(F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("all"))
             .where("all > main.size")
             .select("region", F.col("main.label").alias("main"), F.ceil((F.col("all") - F.col("main.size")) / BLOCK).alias("apart"),
                     F.ceil(F.col("main.size") / BLOCK).alias("joined")))
    if split.isEmpty():
        return components
    place = F.when(F.col("label") == F.col("main"), F.col("apart") + block_of("joined")).otherwise(block_of("apart")).cast("int")
    partners = F.when(F.col("label") == F.col("main"), F.col("apart")).otherwise(F.col("apart") + F.col("joined")).cast("int")
    second = (sets.drop("region").join(labelled.join(split, "region"), "node").withColumns({"block": place, "partners": partners})
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    merged = materialize(linked_labels(second))
    if merged.isEmpty():
        return components
    merged = connected_components(merged).select(F.col("node").alias("label"), F.col("component").alias("further"))
    known = components.select("node", F.col("component").alias("label")).union(merged.select("label", "label")).distinct()
    return known.join(merged, "label", "left").select("node", F.coalesce("further", "label").alias("component"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of similar documents: id, n_shingles, component_id (the smallest id reachable by links).

    Documents with equal sets are one document to the join.  A null, empty or blank text has no shingles
    and links with nothing; a null id has a null component.  Rows that repeat an id are joined by each of
    their texts.  Other columns are left out.
    """
    measured = materialize(shingled(docs, key, text))
    sets = measured.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch"))
    sets = materialize(sets.withColumn("node", F.xxhash64("digest")))
    regions = connected_components(candidate_edges(sets.select(F.col("node").alias("id"), "n_shingles", "sketch")))
    regions = regions.withColumnRenamed("component", "region").join(sets.select("node", "id", "digest"), "node")
    linked = join_regions(materialize(region_sets(docs, regions, key, text))).join(sets.select("node", "id"), "node")
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = linked.join(least, "component").select("node", "component_id")
    groups = sets.join(linked, "node", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return measured.join(groups, "digest", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of documents whose five-word shingles agree to 80 % or more, by links.

    One row per document: doc_id, n_shingles, component_id.
    """
    return similar_groups(read_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
