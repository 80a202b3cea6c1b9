"""From raw documents to sharded training text: rules, deduplication, decontamination, mix, shards.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``folder`` holds the tables
``labels`` and ``benchmark``. ``run`` writes every stage's result to the shared folder and reads
it again as the next one's input, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.columns import stored
from civicflow.llm.decontamination import without_contaminated
from civicflow.llm.mixing import mix, repeated, word_count
from civicflow.llm.near_duplicates import one_of_each
from civicflow.llm.quality import good_documents
from civicflow.llm.sharding import even_tree, shard_of
from civicflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than 5% are benchmark passages."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    # Packed, so that no column of the documents is taken for one of the mix.
    packed = docs.select("source", word_count(F.col("text")).alias("words"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return repeated(mix(packed, size=F.col("words"))).select("doc.*")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard (0 to 39) that each belongs to, in a column ``shard`` that they
    must not have yet."""
    refuse_shard_column(docs)
    return docs.withColumn("shard", shard_of(F.col("doc_id"), even_tree(4, 2, 5)))


def refuse_shard_column(docs: DataFrame) -> None:
    if "shard" in map(str.lower, docs.columns):
        raise ValueError("the documents have a column shard already; rename it first")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    refuse_shard_column(docs)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-pipeline")
    return docs
