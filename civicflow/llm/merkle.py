"""A manifest that proves which rows a dataset holds: a tree of digests with a proof per row.

Rows are leaves, ordered within their source. Every three neighbours hash to one node, level by
level, until each source has one digest; those make the root in the same way. Nodes are stored
by content: a digest leads to its children. A proof goes down from the root by the digits of the
leaf's rank, collects the children that it passes by, and is then reversed, leaf first.

No task holds a source. Trees are built and read in packs of seven levels, at most 2,187 nodes,
so even a source with most of the rows takes few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicflow.llm.columns import stored
from civicflow.session import ship_package
from civicflow.sources.dimensions import broadcast_if_small

ARITY = 3
PACK_LEVELS = 7
PACK = ARITY ** PACK_LEVELS
STEP = "struct<before:string,after:string>"
PATH_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
#: Nodes asked for, each with the siblings of all nodes above it.
REQUEST_SCHEMA = f"tree long, rank long, digest string, subroot string, path array<{STEP}>"
REQUEST_ARROW = pa.schema([("tree", pa.int64()), ("rank", pa.int64()), ("digest", pa.string()), ("subroot", pa.string()), ("path", PATH_ARROW)])
#: Packs: the top digest, and by content the children of every node in it.
PACK_SCHEMA = ("tree long, rank long, size long, digest string, levels int, width int, "
               "records array<struct<digest:string,children:array<string>>>")
PACK_ARROW = pa.schema([("tree", pa.int64()), ("rank", pa.int64()), ("size", pa.int64()), ("digest", pa.string()), ("levels", pa.int32()),
                        ("width", pa.int32()), ("records", pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))])))])


def row_digest(*columns: Column) -> Column:
    """SHA-256, in hex, of values that cannot be mistaken for each other: each as its length in
    bytes, a colon and its text, or "-" if null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
             for c in columns]
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to with the siblings of ``path``."""
    return F.aggregate(path, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of ``path``, leaf to root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _hash(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _ranked(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` stored with ``name``, each row's place from 0 in the order of ``order``, nulls first.

    Rows are sorted in ranges; a row's place is that in its range plus the rows of the ranges
    before, of which there are as many as partitions.
    """
    ranges = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_id", F.monotonically_increasing_id()), "merkle-order")
    piece = F.shiftright("_id", 33)
    before = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy(piece.alias("_piece")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_piece", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (ranges.withColumn("_piece", piece).join(F.broadcast(starts), "_piece")
            .withColumn(name, F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).drop("_id", "_piece", "_start"))


def _levels(size: int) -> int:
    """Levels of hashing that bring ``size`` nodes down to one, at most those of a pack."""
    levels = 0
    while levels < PACK_LEVELS and ARITY ** levels < size:
        levels += 1
    return levels


def _pack(key: tuple, nodes: pa.Table) -> pa.Table:
    """One node over up to 2,187 neighbours, with the records of all nodes made on the way."""
    row, size, records = nodes.sort_by("rank")["digest"].to_pylist(), nodes["size"][0].as_py(), []
    levels, width = _levels(size), len(row)
    for _ in range(levels):
        runs = [row[i:i + ARITY] for i in range(0, len(row), ARITY)]
        row = [_hash(run) for run in runs]
        records += [{"digest": digest, "children": run} for digest, run in zip(row, runs, strict=True)]
    return pa.Table.from_pylist([{"tree": key[0].as_py(), "rank": key[1].as_py(), "size": -(-size // PACK), "digest": row[0],
                                  "levels": levels, "width": width, "records": records}], PACK_ARROW)


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Packs of all trees, a table per round, until each tree has one node.

    ``nodes`` has tree, rank (from 0 in the tree), size (nodes of the tree) and digest.
    """
    rounds = []
    while not rounds or not rounds[-1].where("size > 1").isEmpty():
        below = rounds[-1] if rounds else nodes
        packs = below.select("tree", F.expr(f"rank div {PACK}").alias("pack"), "rank", "size", "digest").groupBy("tree", "pack")
        rounds.append(stored(packs.applyInArrow(_pack, PACK_SCHEMA), "merkle-nodes"))
    return rounds


def _descents(pack: dict, ranks: Iterable[int]) -> list[list[dict]]:
    """The siblings of each rank of ``pack``, from there up to the root.

    Each request starts at the pack's digest. Its rank's digits choose a child at every level;
    the other children are its siblings there.
    """
    children = {record["digest"]: record["children"] for record in pack["records"]}
    found = []
    for rank in ranks:
        digest, passed = pack["digest"], []
        for level in reversed(range(pack["levels"])):
            run, digit = children[digest], rank // ARITY ** level % ARITY
            passed.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1:])})
            digest = run[digit]
        found.append(passed[::-1] + pack["path"])
    return found


def _looked_up(requests: DataFrame, packs: DataFrame) -> DataFrame:
    """``requests`` (tree, rank, digest, subroot, path) with the records that their digests lead
    to. Equal packs are stored once."""
    node = F.struct("levels", "width", "records")
    return (requests.join(packs.groupBy("digest").agg(F.first(node).alias("_node")), "digest")
            .select("tree", "rank", "digest", "subroot", "path", "_node.*"))


def _below(packs: DataFrame) -> DataFrame:
    """Requests for the nodes right below each pack."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.to_pylist():
                bottom = [pack["digest"]]
                children = {record["digest"]: record["children"] for record in pack["records"]}
                for _ in range(pack["levels"]):
                    bottom = [child for digest in bottom for child in children[digest]]
                rows = [{"tree": pack["tree"], "rank": pack["rank"] * PACK + i, "digest": digest, "subroot": pack["subroot"], "path": path}
                        for i, (digest, path) in enumerate(zip(bottom, _descents(pack, range(pack["width"])), strict=True))]
                yield pa.RecordBatch.from_pylist(rows, REQUEST_ARROW)

    return packs.mapInArrow(run, REQUEST_SCHEMA)


def manifest(rows: DataFrame) -> DataFrame:
    """Proofs for all of ``rows`` (source, doc_id, leaf and any other columns).

    Leaves are ordered by source (null first), doc_id (null first) and leaf. Returns ``row`` (the
    row as it came), subroot (the digest of its source), root, and path: its siblings at every
    level from the leaf to the root, those before and those after it. Equal rows are leaves of
    their own. Without rows there are no proofs.
    """
    spark = rows.sparkSession
    ship_package(spark)
    placed = _ranked(rows.select("source", "doc_id", "leaf", F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")),
                     ["source", "doc_id", "leaf"], "place")
    sources = placed.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = stored(_ranked(sources, ["source"], "tree").withColumnRenamed("source", "_source"), "merkle-sources")
    leaves = placed.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", (F.col("place") - F.col("first")).alias("rank"), "size", F.col("leaf").alias("digest"), "row")

    trees = _grown(leaves.drop("row"))
    subroots = trees[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"),
                                F.lit(sources.count()).cast("long").alias("size"), "digest")
    top = _grown(subroots)
    no_path = F.array().cast(f"array<{STEP}>")
    asked = top[-1].select("tree", "rank", "digest", F.lit(None).cast("string").alias("subroot"), no_path.alias("path"))
    for packs in reversed(top):
        asked = _below(_looked_up(asked, packs))
    asked = asked.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"), "digest", F.col("digest").alias("subroot"), "path")
    for packs in reversed(trees[1:]):
        asked = _below(_looked_up(asked, packs))
    found = _looked_up(asked, trees[0])

    def prove(leaves: pa.Table, packs: pa.Table) -> pa.Table:
        pack = packs.to_pylist()[0]
        paths = _descents(pack, [rank - pack["rank"] * PACK for rank in leaves["rank"].to_pylist()])
        return pa.table({"row": leaves["row"], "subroot": pa.array([pack["subroot"]] * len(leaves), pa.string()),
                         "path": pa.array(paths, PATH_ARROW)})

    schema = StructType([leaves.schema["row"], StructField("subroot", StringType()), StructField("path", asked.schema["path"].dataType)])
    proofs = (leaves.select("tree", F.expr(f"rank div {PACK}").alias("pack"), "rank", "row").groupBy("tree", "pack")
              .cogroup(found.groupBy("tree", "rank")).applyInArrow(prove, schema))
    root = top[-1].first()
    return proofs.select("row", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "path")
