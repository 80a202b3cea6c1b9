"""Column expressions and small DataFrame steps shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.session import run_folder

#: Everything in ASCII that is neither a digit nor a lower-case letter.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isdigit() and not "a" <= chr(c) <= "z")
#: The characters that end a word when only white space does: space, tab to carriage return.
BLANKS = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    upper = "".join(map(chr, range(65, 91)))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def _pieces(text: Column, trimmed: str, pattern: str) -> Column:
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(trimmed))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, pattern))


def folded_words(text: Column) -> Column:
    """Words of letters and digits, ASCII letters folded to lower case; none for null."""
    return _pieces(ascii_lower(text), SEPARATORS, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def blank_words(text: Column) -> Column:
    """Words between white space, as written; none for null."""
    return _pieces(text, BLANKS, r"[\x20\x09-\x0D]+")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def unit_draw(*parts: Column) -> Column:
    """A number in (0, 1) that depends on nothing but ``parts``."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that several branches
    read one computed copy and a lost executor costs no recomputation."""
    spark: SparkSession = df.sparkSession
    path = f"{run_folder(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: list[str], parts: list[str], order: list[Column],
             name: str) -> DataFrame:
    """Add ``name``: the rows of each ``group`` numbered from 0 without gaps.

    No task sees a whole group. ``parts`` cut it into pieces, in the order of these
    columns; pieces are counted first, and each row's number is its place in its piece
    plus the rows of the pieces before. None of the columns named here may be null.
    """
    keys = [*group, *parts]
    before = Window.partitionBy(*group).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .drop("_rows"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (df.withColumn("_place", place).join(offsets, keys)
            .withColumn(name, F.col("_place") - 1 + F.col("_before"))
            .drop("_place", "_before"))
