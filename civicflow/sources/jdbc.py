"""Writing the carbon ledger to a relational database over JDBC.

Each micro-batch's rows carry their ``batch_id``. Before appending, the
batch's earlier rows are deleted, so a replayed batch replaces its own
rows instead of adding to them. The Spark JDBC writer batches inserts per
partition; the delete is one statement from the driver.
"""

from __future__ import annotations

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["kafka_partition", "kafka_offset", "household_id", "energy_type", "usage_date",
                  "amount", "emission"]


def _execute(spark: SparkSession, url: str, statement: str, properties: dict) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        st = conn.createStatement()
        st.execute(statement)
        st.close()
    finally:
        conn.close()


#: SQLSTATE of a missing table: SQL standard and most databases, PostgreSQL, Derby, SQL Server.
MISSING_TABLE_STATES = {"42S02", "42P01", "42X05", "42Y55", "S0002"}


def _is_missing_table(spark: SparkSession, exc: Exception) -> bool:
    """Whether the database says that the table is missing. Its messages also speak of missing
    databases and hosts, so only its error codes count."""
    error = getattr(exc, "java_exception", None) or getattr(exc, "_origin", None)
    while error is not None:
        if is_instance_of(spark.sparkContext._gateway, error, "java.sql.SQLException"):
            return error.getSQLState() in MISSING_TABLE_STATES
        error = error.getCause()
    return False


def write_ledger_jdbc(ledger: DataFrame, url: str, table: str, batch_id: int,
                      properties: dict | None = None) -> None:
    """Replace batch ``batch_id``'s ledger rows in ``table`` (created on first use)."""
    props = dict(properties or {})
    spark = ledger.sparkSession
    rows = ledger.select(*LEDGER_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    try:
        _execute(spark, url, f"DELETE FROM {table} WHERE \"batch_id\" = {int(batch_id)}", props)
    except Exception as exc:
        if not _is_missing_table(spark, exc):
            raise
    rows.write.mode("append").jdbc(url, table, properties=props)


def stored_keys(spark: SparkSession, url: str, table: str, batch_id: int, batch: DataFrame,
                properties: dict | None = None) -> DataFrame | None:
    """Feed keys other batches already wrote to ``table`` in ``batch``'s offset ranges.

    The range predicates are pushed to the database, so only matching keys
    are read.
    """
    ranges = (batch.groupBy("kafka_partition")
              .agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi")).collect())
    if not ranges:
        return None
    try:
        stored = spark.read.jdbc(url, table, properties=dict(properties or {}))
        stored.schema
    except Exception as exc:
        if not _is_missing_table(spark, exc):      # else a lost connection would count readings twice
            raise
        return None
    cond = None
    for r in ranges:
        c = ((F.col("kafka_partition") == r["kafka_partition"])
             & F.col("kafka_offset").between(r["lo"], r["hi"]))
        cond = c if cond is None else (cond | c)
    return (stored.where(cond & (F.col("batch_id") != batch_id))
            .select("kafka_partition", "kafka_offset").distinct())


class JdbcLedgerHandler:
    """``foreachBatch`` handler that appends the batch's ledger to a database.

    Feed rows whose key another batch already stored are skipped, so copies
    of a reading that arrive in later micro-batches are not counted twice.
    """

    def __init__(self, url: str, table: str, properties: dict | None = None):
        self.url, self.table, self.properties = url, table, properties or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from civicflow.operators import metering as ops
        feed = ops.dedup_feed(batch)
        seen = stored_keys(batch.sparkSession, self.url, self.table, batch_id, feed, self.properties)
        if seen is not None:
            feed = feed.join(seen, ["kafka_partition", "kafka_offset"], "left_anti")
        ledger = ops.carbon_ledger(ops.readings_from(ops.validate_readings(feed)))
        write_ledger_jdbc(ledger, self.url, self.table, batch_id, self.properties)
