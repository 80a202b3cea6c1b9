"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.columns import numbered, stored
from civicflow.sources.tables import read_table

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Pieces that documents of about one size are cut into while they are numbered.
PIECES = 64


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of one row per source: ``_null, _source, source_size``.

    The sources share ``total`` times the sum of all sizes by weight. No target exceeds
    ``most`` times its source's size; what is cut off is shared again by weight. In closed
    form: a source is full if, at the level where it fills, all sources together still ask
    for no more than there is. The others share the rest. There is one row per source, so
    these windows stay small however many documents there are.
    """
    place = F.row_number().over(Window.orderBy("_null", "_source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    every = Window.partitionBy(F.lit(1))
    full = F.col("source_size") * F.lit(float(most))
    rows = (sizes.withColumn("_weight", weight).withColumn("_level", full / F.col("_weight"))
            .withColumn("_all", F.sum("source_size").over(every) * F.lit(float(total))))
    upto = Window.partitionBy(F.lit(1)).orderBy("_level").rangeBetween(Window.unboundedPreceding, 0)
    asked = F.sum(full).over(upto) + F.col("_level") * (F.sum("_weight").over(every) - F.sum("_weight").over(upto))
    rows = rows.withColumn("_full", asked <= F.col("_all"))
    rest = F.col("_all") - F.coalesce(F.sum(F.when(F.col("_full"), full)).over(every), F.lit(0.0))
    share = rest * F.col("_weight") / F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(every)
    return (rows.withColumn("target", F.when(F.col("_full"), full).otherwise(F.least(share, full)))
            .drop("_weight", "_level", "_all", "_full"))


def mix(docs: DataFrame, seed: int = 7, size: Column | None = None, **targets) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``docs``.

    Every document of a source expects the same number of copies, target / source_size.
    Within the source, documents are put in order of size and the expected copies summed
    up; a document gets one copy for each whole number that the sum, shifted by one random
    offset per source, passes in it. Ordering by size keeps the words taken near the target.
    The offset comes from ``seed`` and the source's name, so reruns agree. A document's size
    is the number of its words, or ``size``.

    Null sources form one source, last in order. Null or empty texts have size 0. Columns
    of ``docs`` with the names added here are replaced.
    """
    old = [c for c in docs.columns if c.lower() in ("size", "source_size", "target", "copies")]
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in old])
    rows = docs.select(doc.alias("_doc"), F.col("source").isNull().alias("_null"),
                       F.coalesce("source", F.lit("")).alias("_source"),
                       (word_count(F.col("text")) if size is None else size).alias("size"),
                       F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns]).alias("_tie"))
    group = ["_null", "_source"]
    aims = source_targets(rows.groupBy(*group).agg(F.sum("size").alias("source_size")), **targets)
    rows = (rows.withColumn("_step", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8))
            .withColumn("_piece", F.pmod("_tie", F.lit(PIECES))))
    rows = numbered(rows, group, ["_step", "_piece"], [F.col("size"), F.col("_tie")], "_rank")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A multiple of 1/4096, which adds to large sums without rounding.
    offset = F.pmod(F.xxhash64(F.lit(seed), *group), F.lit(4096)) / F.lit(4096.0)
    copies = (F.floor(F.col("_expected") * (F.col("_rank") + 1) + offset)
              - F.floor(F.col("_expected") * F.col("_rank") + offset))
    return (rows.join(aims, group).withColumn("_expected", expected)
            .select("_doc.*", "size", "source_size", "target", copies.cast("long").alias("copies")))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix`` as often as its ``copies`` say."""
    return (mixed.where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .drop("_copy"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5:2:1 to 150% of the corpus."""
    docs = read_table(spark, folder, "documents")
    # Texts are read once, to count their words; they are neither sorted nor shuffled.
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "source-mix")
    return mix(sizes, size=F.col("words")).select("doc_id", "size", "source_size", "target",
                                                  (F.col("copies") * F.col("size")).alias("taken"))
