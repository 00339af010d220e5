"""A Merkle manifest of a dataset: one root digest per source and one for all, with a proof for every row.

Rows are leaves. In every source they stand in a fixed order, and each run of FANOUT
neighbours becomes one parent, until one node is left; the sources' last nodes are the
leaves of a small tree on top, whose last node is the root. A level is one grouping:
conditional aggregates put each parent's children into one column per slot, so joining
all slots hashes the parent, and joining all but a node's own slot gives its siblings.

Whoever holds a row, the digests of its siblings on the way up and the root can tell
whether the row is unchanged, without the rest of the dataset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrank.llm.tables import broadcast_if_small, stored

FANOUT = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SLOTS = [f"slot{k}" for k in range(FANOUT)]
#: A level of at most this many nodes, with their siblings on the way up, may be sent to every executor.
BROADCAST_NODES = 20_000


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the joined parts; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row's values, each led by its length in bytes, so that no two rows read the same; null is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """nodes (tree, digest, ...) with their place in the tree, from 0, and the tree's number of nodes.

    One distributed sort orders all trees, and the rows of each sorted partition are
    counted by tree; only these counts are added up, so a tree may fill many partitions.
    """
    ordered = stored(nodes.orderBy("tree", *order, "digest").withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    runs = stored(runs.select("tree", "part", "first", F.sum("n").over(tree).alias("size"),
                              (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before")))
    return ordered.withColumn("part", part).join(broadcast_if_small(runs), ["tree", "part"]).select(
        *nodes.columns, (F.col("before") + F.col("at") - F.col("first")).alias("place"), "size")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of every tree that still has several nodes."""
    slot = F.col("place") % FANOUT
    spread = nodes.filter("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        F.ceil(F.first("size") / FANOUT).alias("size"),
        *[F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(SLOTS)])
    return spread.withColumn("digest", digest(*map(F.col, SLOTS)))


def _siblings() -> Column:
    """What stands left and right of a node among its parent's ``family``, as one element of a path."""
    slot = (F.col("place") % FANOUT).cast("int")
    return F.array(F.struct(F.array_join(F.slice("family", 1, slot), "").alias("left"),
                            F.array_join(F.slice("family", slot + 2, FANOUT), "").alias("right")))


def _grown(nodes: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The nodes with the siblings on their ``path`` to the top of their tree, and each tree's top digest."""
    levels = [stored(_placed(nodes, order))]
    most = levels[0].agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(stored(_parents(levels[-1])))
        most = -(-most // FANOUT)
    tops = reduce(DataFrame.union, [level.filter("size = 1").select("tree", F.col("digest").alias("top")) for level in levels])

    no_path = F.array().cast("array<struct<left: string, right: string>>")
    above = levels[-1].withColumn("path", no_path)
    for level, higher in zip(levels[-2::-1], levels[:0:-1], strict=True):
        parents = above.select("tree", F.col("place").alias("parent"), F.array(*SLOTS).alias("family"), F.col("path").alias("further"))
        if higher.count() <= BROADCAST_NODES:
            parents = F.broadcast(parents)
        above = level.withColumn("parent", F.when(F.col("size") > 1, F.floor(F.col("place") / FANOUT))).join(
            parents, ["tree", "parent"], "left").select(
            *level.columns, F.when(F.col("parent").isNull(), no_path).otherwise(F.concat(_siblings(), "further")).alias("path"))
    return above, stored(tops)


def _proven(rows: DataFrame) -> DataFrame:
    """rows (source, doc_id, digest, ...) with ``subroot``, ``root`` and the ``path`` from their leaf to the root."""
    # a missing source comes first: "-" sorts before "="
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves, subroots = _grown(stored(rows.withColumn("tree", tree).drop("source")), ["doc_id"])
    tops, root = _grown(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("digest")), ["of"])
    sources = stored(tops.join(F.broadcast(root), "tree").select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("further")))
    return leaves.join(broadcast_if_small(sources, BROADCAST_NODES), "tree").withColumn("path", F.concat("path", "further"))


def proofs(documents: DataFrame, columns: Sequence[str] = COLUMNS, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """(doc_id, leaf, subroot, root, path) for every row: all that is needed to check the row alone.

    ``path`` holds, from the leaf up, what stands left and right of the node in its
    parent's digest. A source's rows stand by doc_id, rows without one first, and rows of
    the same id by their digest; repeated rows are leaves of their own. Rows without a
    source form the first source. Texts are digested whole, however long; other columns
    than ``columns`` play no part. An empty table has no proofs.
    """
    rows = documents.select(F.col(source).alias("source"), F.col(doc_id).alias("doc_id"), leaf_digest(columns).alias("digest"))
    return _proven(rows).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path")


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, by: digest(by["left"], node, by["right"]))


def audit(documents: DataFrame, received: Mapping[str, str], columns: Sequence[str] = COLUMNS, doc_id: str = "doc_id",
          source: str = "source") -> DataFrame:
    """Check a received copy of every row against the manifest of the original rows.

    ``received`` names, for columns that may have changed on the way, the column that
    holds the received value. Returns doc_id, leaf, subroot, root and proof_sha256 (the
    digest of all siblings from the leaf up) of the original row, the root that the
    received row leads to, and whether it is the true one. Odd rows count as in ``proofs``.
    """
    rows = documents.select(F.col(source).alias("source"), F.col(doc_id).alias("doc_id"), leaf_digest(columns).alias("digest"),
                            leaf_digest([received.get(c, c) for c in columns]).alias("received"))
    siblings = F.array_join(F.transform("path", lambda by: F.concat(by["left"], by["right"])), "")
    return _proven(rows).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"),
        folded("received").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
