"""Sharding by a weighted hash tree: region, then rack, then shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.columns import numbered, unit_draw
from civicflow.sources.tables import read_table

#: Region -> rack -> shard -> weight.
Tree = dict[str, dict[str, dict[int, float]]]

#: Pieces that a shard is cut into while its rows are numbered.
PIECES = 256


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal weights whose shards are numbered from 0."""
    ids = iter(range(regions * racks * shards))
    return {f"region{r}": {f"rack{k}": {next(ids): 1.0 for _ in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def with_region(tree: Tree, region: str, shards: dict[int, float]) -> Tree:
    """``tree`` with one more region. Rows move into it and nowhere else."""
    if region in tree:
        raise ValueError(f"the tree already has {region}")
    return {**tree, region: {"rack0": dict(shards)}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` falls into.

    At each level every child draws ``-ln(u) / weight``, with ``u`` hashed from the key
    and the child's path, and the smallest draw wins. A child wins in proportion to its
    weight, and its draw depends on no sibling. So a changed weight moves rows only between
    that child's subtree and the others, and a new child only takes rows.
    """
    def descend(node, path: str) -> Column:
        if not isinstance(node, dict):
            return F.lit(int(path.rpartition("/")[2]))
        children = [(f"{path}/{name}", child) for name, child in node.items() if _weight(child) > 0]
        if len(children) == 1:
            return descend(children[0][1], children[0][0])
        draws = F.array(*[F.struct((-F.ln(unit_draw(key, F.lit(at))) / _weight(child)).alias("draw"),
                                   F.lit(i).alias("child")) for i, (at, child) in enumerate(children)])
        if not any(isinstance(child, dict) for _, child in children):
            ids = F.array(*[F.lit(int(at.rpartition("/")[2])) for at, _ in children])
            return F.get(ids, F.array_min(draws)["child"])
        # The winner is drawn once, then only its own subtree is entered.
        return F.element_at(F.transform(F.array(F.array_min(draws)["child"]), lambda won: F.coalesce(
            *[F.when(won == i, descend(child, at)) for i, (at, child) in enumerate(children)])), 1)

    if _weight(tree) <= 0:
        raise ValueError("the tree has no shard with a weight")
    return descend(tree, "")


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Place each document by its ``doc_id`` alone and number the rows of each shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law, shard, slot
    (from 0 without gaps in each shard) and grown_shard, the shard under ``grown``.
    A null text has no bytes. Rows that share a doc_id, null included, share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    piece = F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(PIECES))
    return (numbered(rows.withColumn("_piece", piece), ["shard"], ["_piece"],
                     [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    F.col("slot").cast("long").alias("slot"), "grown_shard"))


def documents_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 shards in 4 regions, and where a 41st shard would put them."""
    tree = even_tree(4, 2, 5)
    return shard_documents(read_table(spark, folder, "documents"), tree,
                           with_region(tree, "region4", {40: 1.0}))
