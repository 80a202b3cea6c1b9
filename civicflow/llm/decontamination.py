"""Finding benchmark passages in documents with a prefix-filtered set join."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.columns import folded_words, stored
from civicflow.sources.tables import read_table

#: Words of a window, and words of a shingle inside it.
WINDOW, SHINGLE = 13, 3
#: Numbers of 64 bits in the bitmap of shingles looked for: 128 KB whatever the benchmark's size.
BITMAP = 1 << 14


def _shingle(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i if i else at) for i in range(length)])


def benchmark_windows(items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """One row per window of each item, keyed by its rarest shingle.

    A document that holds a window holds all its shingles. So with all shingles in one
    global order, the window's first one is the only prefix that has to be joined. The order
    is by rarity: the number of benchmark windows with the shingle, then its hash. Returns
    item_id, key, key_length, offset (of the shingle in the window) and window (its words).
    """
    rows = items.select("item_id", folded_words(F.col("text")).alias("_w")).where(F.size("_w") > 0)
    size = F.least(F.size("_w"), F.lit(window))
    rows = rows.withColumn("_at", F.explode(F.sequence(F.lit(0), F.size("_w") - size)))
    rows = rows.select("item_id", F.slice("_w", F.col("_at") + 1, size).alias("window")).distinct()
    short = F.least(F.size("window"), F.lit(shingle))
    keys = F.transform(F.sequence(F.lit(0), F.size("window") - short), lambda i: F.struct(
        F.coalesce(*[F.when(F.size("window") == n, _shingle(F.col("window"), i, n)) for n in range(1, shingle)],
                   _shingle(F.col("window"), i, shingle)).alias("key"), i.alias("offset")))
    rows = rows.select("item_id", "window", short.alias("key_length"), F.explode(keys).alias("_k")).select("*", "_k.*").drop("_k")
    counted = rows.groupBy("key").agg(F.count(F.lit(1)).alias("_often"))
    return (rows.join(counted, "key").groupBy("item_id", "window", "key_length")
            .agg(F.min(F.struct("_often", "key", "offset")).alias("_first"))
            .select("item_id", "window", "key_length", "_first.key", "_first.offset"))


def _bitmap(windows: DataFrame) -> Column:
    """An array of ``BITMAP`` numbers with one bit set for each key: the low bits of the key
    choose the number, the high six the bit, counted from the sign. At most ``BITMAP`` rows
    come to the driver, whatever the number of windows."""
    key = F.col("key")
    bit = F.lit(63) - F.shiftrightunsigned(key, 58).cast("int")
    rows = (windows.groupBy(key.bitwiseAND(F.lit(BITMAP - 1)).cast("int").alias("i"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
            .collect())
    numbers = [0] * BITMAP
    for row in rows:
        numbers[row["i"]] = row["bits"]
    return F.from_json(F.lit(json.dumps(numbers)), "array<bigint>")


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """The columns ``keep`` of ``docs`` with what each whole text shares with the items.

    Adds n_words, n_hit (words inside any occurrence of a window), n_items, item_ids (sorted
    as strings) and contaminated (at least 5% of the words are hit). An item shorter than a
    window is one window. Null and empty texts have no words and hit nothing; a repeated
    row of ``docs`` is judged by itself.

    Each position's shingle is looked up in a bitmap within the row. Only the few that pass
    leave it, with the words around them, to be joined on the full hash and compared word
    by word. The texts themselves are never shuffled.
    """
    keys = stored(benchmark_windows(items, window), "benchmark-windows")
    lengths = sorted(r[0] for r in keys.select("key_length").distinct().collect())
    bits = _bitmap(keys)

    def wanted(hashed: Column) -> Column:
        number = F.get(bits, hashed.bitwiseAND(F.lit(BITMAP - 1)).cast("int"))
        return F.call_function("shiftleft", number, F.shiftrightunsigned(hashed, 58).cast("int")) < 0

    words, n = F.col("_words"), F.col("_n")

    def candidates(length: int) -> Column:
        passed = F.filter(F.sequence(F.lit(0), n - length), lambda i: wanted(_shingle(words, i, length)))
        first = F.lit(window)
        return F.when(n >= length, F.transform(passed, lambda i: F.struct(
            _shingle(words, i, length).alias("key"), i.alias("at"), F.greatest(i - first, F.lit(0)).alias("from"),
            F.slice(words, F.greatest(i - first, F.lit(0)) + 1, F.lit(2 * window)).alias("around")))
            ).otherwise(F.array())

    found = [candidates(length) for length in lengths]
    none = F.array().cast("array<struct<key:bigint,at:int,from:int,around:array<string>>>")
    rows = (docs.select(F.struct(*keep).alias("_doc"), folded_words(F.col("text")).alias("_words"))
            .withColumn("_n", F.size("_words")).withColumn("_row", F.monotonically_increasing_id())
            .select("_doc", "_row", "_n", F.explode_outer(F.concat(none, *found) if found else none).alias("_c")))
    # Rows without a candidate get a key of their own, so that they spread over all tasks.
    rows = rows.select("_doc", "_row", "_n", F.coalesce("_c.key", "_row").alias("key"), "_c.at", "_c.from", "_c.around")
    start, length = F.col("at") - F.col("offset"), F.size("window")
    hits = (rows.join(keys, "key", "left")
            .withColumn("_hit", (start >= 0) & (start + length <= F.col("_n"))
                        & (F.slice("around", F.greatest(start - F.col("from"), F.lit(0)) + 1, length) == F.col("window")))
            .groupBy("_row").agg(
                F.first("_doc").alias("_doc"), F.first("_n").cast("long").alias("n_words"),
                F.sort_array(F.collect_set(F.when(F.col("_hit"), F.struct(start.alias("start"), (start + length).alias("end"))))).alias("_spans"),
                F.sort_array(F.collect_set(F.when(F.col("_hit"), F.col("item_id").cast("string")))).alias("item_ids")))
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))
    covered = F.aggregate("_spans", begin, lambda acc, span: F.struct(
        F.greatest(acc["end"], span["end"]).alias("end"),
        (acc["hit"] + F.greatest(span["end"] - F.greatest(span["start"], acc["end"]), F.lit(0))).alias("hit")),
        lambda acc: acc["hit"])
    return (hits.withColumn("n_hit", covered)
            .select("_doc.*", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they are."""
    texts = docs.select("text", F.xxhash64("text").alias("_hash"), F.crc32(F.col("text").cast("binary")).alias("_crc"))
    found = find_passages(texts, items, ["_hash", "_crc"]).where("contaminated").select("_hash", "_crc").distinct()
    own = (F.xxhash64(docs["text"]) == found["_hash"]) & (F.crc32(docs["text"].cast("binary")) == found["_crc"])
    return docs.join(found, own, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark items."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return find_passages(docs.select("doc_id", "text"), items, ["doc_id"]).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
