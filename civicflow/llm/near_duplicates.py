"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.columns import stored
from civicflow.llm.tokens import shingles, slices, text_bytes, word_hashes, words
from civicflow.session import ship_package
from civicflow.sources.tables import read_table

#: Words of an n-gram, least Jaccard similarity of a link, and the chance to find a pair
#: that is exactly this similar (more similar pairs are found more surely).
LENGTH, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Hash functions that the bands may use in all.
HASHES = 64
#: Texts of one band group that are compared in one task; larger groups are cut into blocks.
BLOCK = 1024
#: What every text with words has: an ASCII letter or digit, or any other character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def choose_bands(similarity: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that reach ``recall`` within ``hashes``."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)) if similarity < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("too few hash functions for this recall")


def _texts(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts the n-gram hashes and where each text's begin."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets):
        folded, starts, ends, first = words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        yield shingles(word_hashes(folded, starts, ends), first, length)


def _key(ngrams: np.ndarray) -> bytes:
    return hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, bands: int, rows: int, length: int = LENGTH) -> DataFrame:
    """doc_id, text_hash, set_key (equal for equal n-gram sets; null without words) and one
    hash per band."""
    numbers = np.random.default_rng(11).integers(1, 1 << 63, (2, bands * rows), dtype=np.uint64)
    factors, shifts = numbers[0] | np.uint64(1), numbers[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = [], []
            for grams, at in _texts(batch.column("text"), length):
                full = np.flatnonzero(np.diff(at))
                band = np.zeros((bands, len(full)), np.uint64)
                for k in range(bands * rows if len(full) else 0):
                    least = np.minimum.reduceat(grams * factors[k] + shifts[k], at[full])
                    band[k // rows] = (band[k // rows] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
                own = dict(zip(full.tolist(), band.T.astype(np.int64).tolist(), strict=True))
                for i in range(len(at) - 1):
                    keys.append(_key(np.unique(grams[at[i]:at[i + 1]])) if i in own else None)
                    hashes.append(own.get(i, []))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(keys, pa.binary()),
                 pa.array(hashes, pa.list_(pa.int64()))], names=["doc_id", "text_hash", "set_key", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(run, f"doc_id {kind}, text_hash long, set_key binary, bands array<long>"))


def _groups(texts: DataFrame) -> DataFrame:
    """set_key with the band groups it has to be compared in.

    A group is all texts with one band hash. Most near copies meet in many bands in the
    same company; such a group is kept once, for its first band.
    """
    rows = texts.select("set_key", F.posexplode("bands").alias("band", "hash"))
    alike = (rows.groupBy("band", "hash").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("set_key")).alias("_x"),
        F.sum(F.shiftright(F.xxhash64(F.lit(1), "set_key"), 31)).alias("_y")).where("members > 1"))
    kept = (alike.groupBy("members", "_x", "_y").agg(F.min(F.struct("band", "hash")).alias("_g"))
            .select("_g.*", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    return (rows.join(kept, ["band", "hash"]).groupBy("set_key")
            .agg(F.collect_list(F.struct("band", "hash", "blocks")).alias("groups")))


def _compared(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        """Links of one pair of blocks: each text's number of links, and an edge from it to
        the first text of its connected part."""
        keys = np.array(table["set_key"].to_pylist(), dtype=object)
        _, unique = np.unique(keys.astype("S16"), return_index=True)
        table, keys = table.take(pa.array(unique)), keys[unique]
        n, band = len(keys), table["band"][0].as_py()
        block = table["block"].to_numpy()
        if n < 2:
            return table.select([]).slice(0, 0).append_column("set_key", pa.array([], pa.binary())).append_column(
                "root", pa.array([], pa.binary())).append_column("links", pa.array([], pa.int64()))
        sets = [np.frombuffer(x, np.uint64) for x in table["ngrams"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        values, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(n), sizes), often[code] > 1
        code, owner = (np.cumsum(often > 1) - 1)[code[shared]], owner[shared]
        common, width = np.zeros((n, n)), 4096
        order = np.argsort(code, kind="stable")
        code, owner = code[order], owner[order]
        for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
            a, b = np.searchsorted(code, (start, start + width))
            has = np.zeros((n, width), np.float32)
            has[owner[a:b], code[a:b] - start] = 1
            common += has @ has.T
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        if table["left"][0].as_py() != table["right"][0].as_py():
            linked &= block[:, None] != block[None, :]
        bands = np.stack([np.frombuffer(x, np.int64) for x in table["bands"].to_pylist()])
        for earlier in range(band):             # this pair was compared there
            linked &= bands[:, earlier][:, None] != bands[:, earlier][None, :]
        root = np.arange(n)
        while True:
            best = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
            best = best[best]
            if (best == root).all():
                break
            root = best
        found = np.flatnonzero(linked.any(axis=1))
        return pa.table({"set_key": pa.array(keys[found].tolist(), pa.binary()), "root": pa.array(keys[root[found]].tolist(), pa.binary()),
                         "links": pa.array(linked.sum(axis=1)[found], pa.int64())})
    return run


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots themselves.

    The smallest node of each connected component is its root. Every round first ties each
    node's larger neighbours to its smallest one, then its smaller neighbours, until each
    node hangs directly on its root. Rounds are written to the shared folder. Long chains
    halve with every round, and no group of neighbours is collected.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else (
            pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.join(least, "a")
        if larger:
            return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        return (tied.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least.where("a <> m").select("a", F.col("m").alias("b"))).distinct())

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs, before = stored(edges.select("a", "b").where("a <> b").distinct(), "components"), None
    while (now := mark(pairs)) != before:
        before = now
        pairs = stored(star(star(pairs, True), False), "components")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _classified(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """The signatures of ``docs``, and for each n-gram set its class (root), n_links,
    n_copies, and the doc_id (_id) and text hash (_hash) of its first row.

    Copies are merged first. The bands find candidates; every candidate pair is then
    verified on its full n-gram sets, block by block inside tasks, so pairs are never rows.
    """
    ship_package(docs.sparkSession)
    bands, rows = choose_bands(similarity, recall)
    signed = stored(signatures(docs, bands, rows, length), "ngram-signatures")
    texts = (signed.where(F.col("set_key").isNotNull()).groupBy("set_key")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("_first"), F.first("bands").alias("bands"),
                  F.count(F.lit(1)).alias("n_copies")))
    wanted = texts.join(_groups(texts), "set_key").select("_first.*", "set_key", "bands", "groups")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(grams[a:b]) for grams, at in _texts(batch.column("text"), length)
                     for a, b in zip(at[:-1], at[1:], strict=True)]
            bands = [np.array(x, np.int64).tobytes() for x in batch.column("bands").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), batch.column("groups"), pa.array(bands, pa.binary()),
                 pa.array([x.tobytes() for x in found], pa.binary())], names=["set_key", "groups", "bands", "ngrams"])

    read = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
    full = (read.join(wanted, (F.col("_hash") == F.col("text_hash")) & F.col("_id").eqNullSafe(F.col("doc_id")))
            .select("text", "set_key", "bands", "groups")
            .mapInArrow(sets, "set_key binary, groups array<struct<band:int,hash:long,blocks:int>>, bands binary, ngrams binary"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    members = (full.select("set_key", "bands", "ngrams", F.explode("groups").alias("_g"))
               .select("set_key", "bands", "ngrams", "_g.*").withColumn("block", own)
               .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("left", F.least("block", "_other")).withColumn("right", F.greatest("block", "_other")))
    links = stored(members.groupBy("band", "hash", "left", "right").applyInArrow(
        _compared(similarity), "set_key binary, root binary, links long"), "ngram-links")
    counts = links.groupBy("set_key").agg(F.sum("links").alias("n_links"))
    roots = components(links.select(F.col("set_key").alias("a"), F.col("root").alias("b")))
    grouped = stored(texts.select("set_key", "n_copies", F.col("_first.doc_id").alias("_id"), F.col("_first.text_hash").alias("_hash"))
                     .join(counts, "set_key", "left").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
                     .select("set_key", "n_copies", "_id", "_hash", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                             F.coalesce("root", "set_key").alias("root")), "ngram-classes")
    return signed, grouped


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``similarity``.

    Returns one row per row of ``docs``: doc_id, text_hash, class_id (the smallest doc_id
    that links lead to), n_links (different texts that are similar enough) and n_copies
    (rows with the same n-grams, itself included). A text with fewer words than an n-gram
    is one short n-gram. Null texts and texts without words link to nothing, not even to
    each other: their class is their own doc_id. Where doc_ids are null or repeated,
    different classes can have the same class_id.

    Options are ``similarity``, ``recall`` (the chance to find a pair exactly this similar)
    and ``length`` (words of an n-gram).
    """
    signed, grouped = _classified(docs, **options)
    first = grouped.groupBy("root").agg(F.min("_id").alias("class_id"))
    classes = grouped.join(first, "root").select("set_key", "class_id", "n_links", "n_copies")
    alone = F.col("set_key").isNull()
    return (signed.select("doc_id", "text_hash", "set_key")
            # Rows without words get keys of their own, so that they spread over all tasks.
            .withColumn("_k", F.coalesce("set_key", F.unhex(F.hex(F.xxhash64("doc_id", "text_hash")))))
            .join(classes.withColumnRenamed("set_key", "_k"), "_k", "left")
            .select("doc_id", "text_hash", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
                    F.when(alone, F.lit(1)).otherwise(F.col("n_copies")).cast("long").alias("n_copies")))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates: the one with the smallest
    doc_id, and of several the one with the smallest text hash. Rows without words stay,
    and so do different texts whose doc_ids are null or equal."""
    _, grouped = _classified(docs, **options)
    first = (grouped.groupBy("root").agg(F.min(F.struct("_id", "_hash")).alias("_f"))
             .select(F.col("_f._id").alias("doc_id"), F.col("_f._hash").alias("text_hash"), F.lit(True).alias("_first")))
    wordless = ~F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.col("doc_id").alias("_id"),
                        wordless.alias("_wordless"),
                        # Rows without words get keys of their own, so that none counts as a copy.
                        F.when(wordless, F.monotonically_increasing_id()).otherwise(F.xxhash64("text")).alias("_hash"))
    return (whole.join(first, (F.col("_hash") == F.col("text_hash")) & F.col("_id").eqNullSafe(F.col("doc_id")), "left")
            .where("_first or _wordless").dropDuplicates(["_id", "_hash"]).select("_doc.*"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_hash")
