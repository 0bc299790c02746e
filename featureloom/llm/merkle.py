"""A hash tree over a table: one root stands for all rows, and a proof ties each row to it.

Rows of one source form a tree in the order of their ids; the roots of the sources, in their order, form the tree on
top. Every three neighbours, fewer at the end, hash to their parent until one node remains. The tree is stored as node
rows that name their parent. To keep the number of passes low, a row spans up to :data:`LEVELS` levels: it lists the
siblings met on the way to the node that it names. :func:`verify` climbs from every leaf at once by a recursive query.

Digests are SHA-256 over the hexadecimal text of the parts, kept as 32 bytes and given out as lower-case hex.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from featureloom.llm.components import saved
from featureloom.session import work_dir

ARITY = 3
LEVELS = 6
SPAN = ARITY**LEVELS
TOP = -1  # the number of the tree over all sources

NODE = "struct<tier: int, tree: long, position: long>"
ROWS = (
    f"node {NODE}, many long, leaves long, digest binary, doc_id long, claimed binary, "
    f"steps array<struct<left: binary, right: binary>>, up {NODE}, up_copies long"
)


def digest(*columns: str, **changed: Column) -> Column:
    """The SHA-256 digest of a row's columns: each as its length in bytes, a colon and its text, or ``-`` for null.

    ``changed`` replaces the value of a column.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def _placed(rows: DataFrame, trees: list[str], *order: str) -> DataFrame:
    """Adds ``position``, each row's place from 0 in the order given, within its tree if ``trees`` names a column.

    Rows are dealt out by ranges, then counted within each range; no tree has to fit one task.
    """
    ranged = saved(rows.repartitionByRange(*trees, *order).withColumn("range", F.spark_partition_id()))
    counts = ranged.groupBy(*trees, "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy(*trees).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*trees, "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*trees, "range").orderBy(*order)) - 1
    placed = ranged.withColumn("place", place).join(before, [*trees, "range"])
    return placed.withColumn("position", F.col("place") + F.col("before")).drop("range", "place", "before")


def parent(digests: list[bytes]) -> bytes:
    return sha256("".join(d.hex() for d in digests).encode()).digest()


def grow(members: list[bytes], alone: bool) -> tuple[bytes, list[list[tuple[bytes, bytes]]]]:
    """Hashes up to :data:`SPAN` neighbours to one node: its digest, and the siblings that each member meets on the way.

    ``alone`` says that the members are their tree's only nodes, which end in its root as soon as one node is left.
    """
    levels = [members]
    while len(levels[-1]) > 1 or (not alone and len(levels) <= LEVELS):
        levels.append([parent(levels[-1][i : i + ARITY]) for i in range(0, len(levels[-1]), ARITY)])
    paths = []
    for place in range(len(members)):
        path = []
        for level in levels[:-1]:
            first = place - place % ARITY
            path.append((b"".join(level[first:place]), b"".join(level[place + 1 : first + ARITY])))
            place //= ARITY
        paths.append(path)
    return levels[-1][0], paths


@dataclass(frozen=True)
class Manifest:
    """The stored tree: its node rows, the tier where the roots of the sources stand, and the root (None: no rows)."""

    nodes: DataFrame
    source_tier: int
    root: str | None


def _tiers(nodes: int) -> int:
    """How many node rows lie between a leaf and the root of a tree with so many leaves."""
    tiers = 1
    while nodes > SPAN:
        nodes, tiers = -(-nodes // SPAN), tiers + 1
    return tiers


def build_manifest(rows: DataFrame) -> Manifest:
    """Builds and stores the tree of rows that have ``source``, ``doc_id``, ``digest`` and ``claimed``.

    Sources come in byte order, a null one first, and the rows of a source by ``doc_id``, null ones first, then by
    digest. ``claimed`` is a second digest, kept beside the leaf, that :func:`verify` holds against the tree.
    """
    spark = rows.sparkSession
    rows = saved(rows.select("source", "doc_id", "digest", "claimed"))
    sources = saved(_placed(rows.groupBy("source").agg(F.count("*").alias("many")), [], "source"))
    n_sources, largest = sources.agg(F.count("*"), F.max("many")).first()
    if not n_sources:
        return Manifest(spark.createDataFrame([], ROWS), 0, None)
    source_tier = _tiers(largest)
    schema = spark.createDataFrame([], ROWS).schema

    def block(table: pa.Table) -> pa.Table:
        members = table.sort_by("position").to_pylist()
        tier, tree, position = (members[0][name] for name in ("tier", "tree", "position"))
        alone, leaves = members[0]["many"] <= SPAN, sum(m["leaves"] for m in members)
        top, paths = grow([m["digest"] for m in members], alone)
        if not alone:
            up, many = {"tier": tier + 1, "tree": tree, "position": position // SPAN}, -(-members[0]["many"] // SPAN)
        elif tree != TOP:
            up, many = {"tier": source_tier, "tree": TOP, "position": tree}, n_sources
        else:
            up, many = None, 1
        out = [
            {
                "node": {name: m[name] for name in ("tier", "tree", "position")},
                "steps": [{"left": left, "right": right} for left, right in path],
                "up": up,
                "up_copies": -(-leaves // SPAN),
            }
            | {name: m[name] for name in ("many", "leaves", "digest", "doc_id", "claimed")}
            for m, path in zip(members, paths, strict=True)
        ]
        out.append({"node": up, "many": many, "leaves": leaves, "digest": top})  # a member of the next tier
        return pa.Table.from_pylist(out, arrow)

    arrow, folder = to_arrow_schema(schema), work_dir(spark, "manifest")
    trees = sources.select(F.col("source").alias("name"), "many", F.col("position").alias("tree"))
    leaves = rows.join(trees, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    members = _placed(leaves, ["tree"], "doc_id", "digest").select(
        F.lit(0).alias("tier"), "tree", "position", "many", F.lit(1).cast("long").alias("leaves"), "digest", "doc_id", "claimed"
    )
    for tier in range(source_tier + _tiers(n_sources)):
        if tier:
            stored = spark.read.schema(schema).parquet(*[f"{folder}/{t}" for t in range(tier)])
            members = stored.where(F.col("steps").isNull() & (F.col("node.tier") == tier)).select(
                "node.*", "many", "leaves", "digest", "doc_id", "claimed"
            )
        blocks = members.groupBy("tree", F.floor(F.col("position") / SPAN).alias("block"))
        blocks.applyInArrow(block, schema).write.parquet(f"{folder}/{tier}")
    stored = spark.read.schema(schema).parquet(*[f"{folder}/{t}" for t in range(source_tier + _tiers(n_sources))])
    root = stored.where("node IS NULL").select(F.lower(F.hex("digest"))).first()[0]
    return Manifest(stored.where("steps IS NOT NULL"), source_tier, root)


CLIMB = """
WITH RECURSIVE climb AS (
    SELECT doc_id, digest AS leaf, CAST(NULL AS BINARY) AS subroot, up, up_copies,
           aggregate(steps, X'', (seen, s) -> concat(seen, s.left, s.right)) AS siblings,
           aggregate(steps, claimed, (h, s) -> unhex(sha2(lower(hex(concat(s.left, h, s.right))), 256))) AS folded
    FROM {leaves}
    UNION ALL
    SELECT c.doc_id, c.leaf, if(n.node.tier = {source_tier}, n.digest, c.subroot), n.up, n.up_copies,
           aggregate(n.steps, c.siblings, (seen, s) -> concat(seen, s.left, s.right)),
           aggregate(n.steps, c.folded, (h, s) -> unhex(sha2(lower(hex(concat(s.left, h, s.right))), 256)))
    FROM climb c JOIN {nodes} n ON c.up = n.node AND pmod(xxhash64(c.leaf, c.doc_id), c.up_copies) = n.copy
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, siblings, lower(hex(folded)) AS folded_root
FROM climb WHERE up IS NULL
"""
"""Climbs from all leaves at once. Each step appends the siblings met and folds the claimed digest with them."""


def verify(manifest: Manifest) -> DataFrame:
    """Folds each leaf's claimed digest up to the root and compares: one row per leaf.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``siblings`` (the digests of the proof, end to end),
    ``folded_root`` and ``verified``. A parent is stored once for every :data:`SPAN` leaves below it, and they are
    dealt over its copies, so that the root of a large source is no hot key.
    """
    spark, nodes = manifest.nodes.sparkSession, manifest.nodes
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("leaves") / SPAN) - 1))
    above = nodes.where("node.tier > 0").select("*", copies.alias("copy"))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # all leaves climb; the depth of the tree bounds the steps
    try:
        climbed = spark.sql(CLIMB, leaves=nodes.where("node.tier = 0"), nodes=above, source_tier=manifest.source_tier)
        climbed = saved(climbed)
    finally:
        spark.conf.set(limit, before)
    root = F.lit(manifest.root)
    return climbed.select("*", root.alias("root"), (F.col("folded_root") == root).alias("verified"))
