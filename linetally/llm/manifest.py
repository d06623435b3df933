"""A Merkle manifest of a table: one digest that vouches for every row, and the means to prove it row by row.

Rows are leaves, in order within their group; every 16 neighbours become one parent until one node is left, and the
groups' last nodes give the root in the same way. A level of a block of 256 nodes is one string of digests, so parents hash
substrings of fixed width and a node's siblings are the substrings at its sides. The blocks' last nodes are the next
round's leaves. Only digests are shuffled, never the texts, and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table, settled
from linetally.operators.joins import broadcast_if_small
from linetally.operators.reports import number_rows

DIGEST, RUN = 64, 16
BLOCK = RUN * RUN
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PARENTS = f"""array_join(transform(sequence(0, (length({{level}}) - 1) div {RUN * DIGEST}),
    i -> sha2(substr({{level}}, i * {RUN * DIGEST} + 1, {RUN * DIGEST}), 256)), '')"""
# The digests before and after node {at} in its run of a level.
SIDES = f"""struct(substr({{level}}, ({{at}} div {RUN}) * {RUN * DIGEST} + 1, ({{at}} % {RUN}) * {DIGEST}) AS before,
    substr({{level}}, ({{at}} + 1) * {DIGEST} + 1, ({RUN - 1} - {{at}} % {RUN}) * {DIGEST}) AS after)"""
# A level with a single node is the last, so it has no sides and no parent.
PATH = f"""concat(if(n > 1, array({SIDES.format(level='leaves', at='i')}), array()),
    if(n > {RUN}, array({SIDES.format(level='parents', at=f'(i div {RUN})')}), array()))"""
FOLDED = "aggregate({path}, {leaf}, (node, x) -> sha2(concat(x.before, node, x.after), 256))"
SIBLINGS = "array_join(transform({path}, x -> concat(x.before, x.after)), '')"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values one after another: ``-`` for NULL, else the UTF-8 length, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def in_blocks(nodes: DataFrame, *carried: str) -> DataFrame:
    """Nodes (``tree``, ``i``, ``n`` nodes in the tree, ``digest``) as blocks with their levels and last node, ``top``."""
    blocks = nodes.groupBy("tree", "n", F.expr(f"i div {BLOCK}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("i", "digest", *carried))).alias("nodes"))
    blocks = blocks.select("*", F.expr("array_join(nodes.digest, '')").alias("leaves"))
    blocks = blocks.select("*", F.expr(f"if(n > 1, {PARENTS.format(level='leaves')}, leaves)").alias("parents"))
    return blocks.select("*", F.expr(f"if(n > {RUN}, {PARENTS.format(level='parents')}, parents)").alias("top"))


def with_upper_path(blocks: DataFrame) -> DataFrame:
    """Adds each block's path, the sides of its last node and of all nodes above, and the ``tree_root``."""
    tops = blocks.select("tree", F.col("block").alias("i"), F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("n"), F.col("top").alias("digest"))
    if tops.where("n > 1").isEmpty():
        return blocks.select("*", F.expr("array()").cast("array<struct<before: string, after: string>>").alias("upper"), F.col("top").alias("tree_root"))
    upper = paths(tops).select("tree", F.col("i").alias("block"), F.col("path").alias("upper"), "tree_root")
    return blocks.join(upper, ["tree", "block"])


def paths(nodes: DataFrame) -> DataFrame:
    """``tree``, ``i``, ``path`` to the tree's last node, and that node, ``tree_root``."""
    found = with_upper_path(settled(in_blocks(nodes)))
    return found.select("tree", "tree_root", F.expr(f"inline(transform(nodes, (x, i) -> struct(x.i, concat({PATH}, upper) AS path)))"))


def manifest(rows: DataFrame) -> DataFrame:
    """``id``, ``leaf``, ``subroot`` of its group, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``rows`` have ``id``, ``group``, ``leaf`` and ``claimed``, the digest of the row as it is now, NULL if unchanged. Leaves
    are in order of id and, for equal ids, of digest; groups in order of their bytes, NULL first. ``folded_root`` is what the claimed digest
    gives with the siblings of the original, whose digest is ``proof_sha256``. Equal rows are leaves of their own; an empty table has no root and gives no rows.
    """
    leaves = number_rows(rows.select("id", "group", "leaf", "claimed"), ["group", "id", "leaf"])
    groups = leaves.groupBy("group").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    groups = settled(number_rows(groups, ["group"], "tree"))
    n_groups = groups.count()
    near = broadcast_if_small(groups.withColumnRenamed("group", "of"), n_groups)
    nodes = leaves.join(near, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("pos") - F.col("first")).alias("i"), "n", F.col("leaf").alias("digest"), "id", "claimed")
    blocks = with_upper_path(settled(in_blocks(nodes, "id", "claimed")))
    subroots = blocks.where("block = 0").select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("i"), F.lit(n_groups).cast("long").alias("n"), F.col("tree_root").alias("digest"))
    above = settled(paths(subroots).select((F.col("i") + 1).alias("tree"), F.col("path").alias("last"), F.col("tree_root").alias("root")))
    proven = blocks.join(broadcast_if_small(above, n_groups), "tree").withColumn("above", F.expr("concat(upper, last)"))
    proven = proven.select("tree_root", "root", F.expr(f"""inline(transform(
        transform(nodes, (x, i) -> struct(x, concat({PATH}, above) AS path)),
        y -> struct(y.x.id, y.x.digest AS leaf, sha2({SIBLINGS.format(path='y.path')}, 256) AS proof_sha256,
            {FOLDED.format(path='y.path', leaf='coalesce(y.x.claimed, y.x.digest)')} AS folded_root)))"""))
    return proven.select("id", "leaf", F.col("tree_root").alias("subroot"), "root", "proof_sha256", "folded_root", F.expr("folded_root = root").alias("verified"))


def documents_with_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, grouped by source, checked against a copy in which one in five lost its capitals."""
    documents = read_table(spark, tables_dir, "documents").select(*COLUMNS)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    texts = F.translate("text", CAPITALS, SMALL)
    rows = documents.select(
        F.col("doc_id").alias("id"), F.col("source").alias("group"), row_digest([F.col(c) for c in COLUMNS]).alias("leaf"),
        F.when(changed, row_digest([texts if c == "text" else F.col(c) for c in COLUMNS])).alias("claimed"))
    return manifest(rows).withColumnRenamed("id", "doc_id")
