"""A Merkle manifest: one root hash for a dataset, and a proof for each document.

The leaves of a source, in ``doc_id`` order, are hashed in runs of three, the
results again in runs of three, and so on to one subroot a source.  The subroots,
in source order, form a tree of the same kind, whose top is the root.  A document
is proved by the hashes beside its path to the root: whoever holds the root can
check one document without reading any other.

A tree is cut into *blocks* of consecutive nodes whose number is a power of three,
so that no run crosses two blocks.  A block keeps each of its levels as one string
of 64-digit hashes.  A parent is the hash of 192 characters of the level below, and
the siblings of a node are the characters beside it.  The tops of all blocks are the
nodes of the next, much smaller round.  Then proofs go down again, block by block.
No task holds more than a block, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root

RUN = 3
DIGITS = 64
# Levels in a block: 3^6 nodes.
LEVELS = 6

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts together."""
    return F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256)


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document's fields, each with its length, or ``-`` for a null.

    ``changed`` gives other values for some fields, as when stored documents are
    compared with a manifest.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return digest(*sized)


def _places(nodes: DataFrame) -> DataFrame:
    """Nodes with ``place``, counted from 0 in ``tree`` by ``key``, and ``size``, the nodes of their tree.

    Rows are dealt out by ranges of the whole key, so a large tree spreads over
    many tasks, and written, since a recomputed range could get other bounds.
    """
    by = [F.col("tree"), F.col("key"), F.col("hash")]
    dealt = nodes.repartitionByRange(*by).withColumn("part", F.spark_partition_id()).checkpoint()
    # A row for each tree in each part.
    counts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", before.alias("before"), F.sum("n").over(parts).alias("size"))
    rank = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "hash"))
    placed = dealt.withColumn("rank", rank).join(starts, ["tree", "part"])
    return placed.select("tree", (F.col("before") + F.col("rank") - 1).alias("place"), "size", "hash", "item")


def _slice(text: Column, start: Column, stop: Column) -> Column:
    """Hashes ``start`` to ``stop`` of a level; on bytes this needs no search for characters."""
    return F.substring(text, (start * DIGITS + 1).cast("int"), ((stop - start) * DIGITS).cast("int"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (RUN * DIGITS)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda run: F.sha2(_slice(level, run * RUN, (run + 1) * RUN), 256)), "").cast("binary")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """A row for each block: its members in order, its levels as strings, and its ``top``."""
    members = F.sort_array(F.collect_list(F.struct("place", "hash", "item")))
    block = F.floor(F.col("place") / RUN**levels).alias("place")
    out = nodes.groupBy("tree", block, "size").agg(members.alias("members"))
    out = out.withColumn("level0", F.array_join("members.hash", "").cast("binary"))
    top = F.col("level0")
    for i in range(levels):
        # A tree grows another level as long as more than one node is left in all its blocks.
        out = out.withColumn(f"level{i + 1}", F.when(F.col("size") > RUN**i, _parents(F.col(f"level{i}"))))
        top = F.coalesce(F.col(f"level{i + 1}"), top)
    return out.withColumn("top", top.cast("string"))


def _proofs(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``item``, ``hash`` and the rest of ``above`` for each member, with its own siblings before those of its block."""
    joined = blocks.join(above, ["tree", "place"])
    rest = [c for c in above.columns if c not in ("tree", "place", "proof")]
    kept = [F.col(f"level{i}") for i in range(levels)]
    rows = joined.select("size", "proof", *rest, *kept, F.posexplode("members").alias("at", "member"))
    own = []
    for i in range(levels):
        node = F.floor(F.col("at") / RUN**i)
        run = node - node % RUN
        left, right = _slice(F.col(f"level{i}"), run, node), _slice(F.col(f"level{i}"), node + 1, run + RUN)
        own.append(F.when(F.col("size") > RUN**i, F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))))
    siblings = F.filter(F.array(*own), lambda s: s.isNotNull())
    return rows.select("member.item", "member.hash", *rest, F.concat(siblings, "proof").alias("proof"))


def _grow(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks of every round, until each tree is one block."""
    rounds = []
    while True:
        rounds.append(_blocks(nodes, levels).checkpoint())
        if rounds[-1].where(F.col("size") > RUN**levels).isEmpty():
            return rounds
        size = F.ceil(F.col("size") / RUN**levels)
        nodes = rounds[-1].select("tree", "place", size.alias("size"), F.col("top").alias("hash"), F.struct("tree", "place").alias("item"))


def _descend(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Proofs of the nodes of the first round, from those of the last round's blocks."""
    for blocks in reversed(rounds[1:]):
        above = _proofs(blocks, above, levels).select("item.*", *[c for c in above.columns if c not in ("tree", "place")])
    return _proofs(rounds[0], above, levels)


def build_manifest(documents: DataFrame, carry: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row of ``documents``.

    ``proof`` lists, from the leaf upwards, the hashes to the ``left`` and ``right``
    of the path, as text without gaps; see :func:`folded_root`.  ``carry`` adds
    columns computed from the documents' own.  Documents without a source form a
    tree of their own, which comes first.  Null ids come before others, and rows
    that share an id are ordered by leaf, so the root doesn't depend on how the
    table is stored.  An empty table has no root and gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    carry = carry or {}
    # "-" stands for no source and sorts before any text that begins with ".".
    tree = F.coalesce(F.concat(F.lit("."), F.col("source").cast("string")), F.lit("-"))
    item = F.struct(F.col("doc_id"), *[c.alias(name) for name, c in carry.items()])
    leaves = documents.select(tree.alias("tree"), F.col("doc_id").alias("key"), leaf_hash().alias("hash"), item.alias("item"))
    sources = _grow(_places(leaves), levels)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("hash"), F.struct("tree", "place").alias("item"))
    top = _grow(_places(subroots), levels)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = top[-1].select("tree", "place", F.col("top").alias("root"), nothing.alias("proof"))
    proved = _descend(top, root, levels).select("item.*", F.col("hash").alias("subroot"), "root", "proof")
    return _descend(sources, proved, levels).select("item.*", F.col("hash").alias("leaf"), "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def siblings(proof: Column) -> Column:
    """The hashes of a proof from left to right and upwards, as one text."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), "")
