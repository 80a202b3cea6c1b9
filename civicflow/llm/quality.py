"""Quality rules whose cutoffs come with a bound on how many good documents they reject."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.columns import blank_words, let, stored
from civicflow.sources.tables import read_table

#: Measures a document may be rejected for; larger is worse. Shares are per word or per line.
RULES = {
    "symbol_share": "n_symbols / n_words",
    "mark_share": "n_marks / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "mean_word_length": "word_chars / n_words / 100",
}
#: Cutoffs tried for every rule, fixed before any label is seen: 1% to 400% in steps of a quarter.
CUTOFFS = tuple(round(0.01 * 1.25 ** i, 4) for i in range(28))
#: Share of good documents that all rules together may reject in a stratum.
RISK = 0.05
#: Chance that this fails to hold in any stratum.
ERROR = 0.05
#: The names that ``features`` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks")


def repeated_window_words(words: Column, n_words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in ``words``.

    Windows are hashed, and each hash is stored with the window's position in its low bits.
    One sort of these numbers puts equal windows side by side, so the cost stays near
    linear in the text. Neighbours whose hashes agree are compared word by word.
    """
    bits = F.ceil(F.log2(n_words + F.lit(1.0))).cast("int")
    packed = F.transform(F.sequence(F.lit(0), n_words - 3), lambda i: F.call_function(
        "shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits)
        .bitwiseOR(i.cast("long")))

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

    def same(x: Column, y: Column) -> Column:
        agree = F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0
        for i in range(3):
            agree = agree & (F.get(words, position(x) + i) == F.get(words, position(y) + i))
        return agree

    def positions(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(repeated, position))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    counted = let(F.sort_array(packed), lambda ordered: let(positions(ordered), covered))
    return F.when(n_words < 3, F.lit(0)).otherwise(counted).cast("long")


def features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the measures of each whole text.

    A null or empty text has no words and zeros throughout. A line counts as a duplicate if
    it has a word and equals an earlier line.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = (docs.select(*keep, blank_words(text).alias("_words"), lines.alias("_lines"),
                         F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                         (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_marks"))
             .withColumn("_n", F.size("_words")))
    return parts.select(
        *keep, F.col("_n").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_words"), F.col("_n")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"), "n_marks")


def _log_gamma(x: Column) -> Column:
    """ln Γ(x) for x >= 1: Stirling's series after eight steps up, where it is exact to 1e-13."""
    y = x + F.lit(8.0)
    series = ((y - 0.5) * F.ln(y) - y + F.lit(0.5 * math.log(2 * math.pi))
              + 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5))))
    steps = F.lit(0.0)
    for i in range(8):
        steps = steps + F.ln(x + F.lit(float(i)))
    return series - steps


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k < n p, else 1.

    The terms from k down fall at least geometrically, so those left out after twelve
    deviations do not change a double.
    """
    terms = F.sequence(F.lit(0), F.least(k, F.ceil(12 * F.sqrt(n * p)) + 60).cast("long").cast("int"))
    log_top = (_log_gamma(n + F.lit(1.0)) - _log_gamma(k + F.lit(1.0)) - _log_gamma(n - k + F.lit(1.0))
               + k * math.log(p) + (n - k) * math.log1p(-p))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    summed = F.aggregate(terms, start, lambda acc, i: F.struct(
        (acc["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"),
        (acc["total"] + acc["term"]).alias("total")), lambda acc: acc["total"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(log_top) * summed)


def risk_controlled_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK,
                            error: float = ERROR) -> DataFrame:
    """The strictest safe cutoff of each rule and stratum: ``_stratum, _rule, cutoff``.

    ``labels`` (doc_id, quality) mark good documents with 1. For every rule, cutoff and
    stratum the good documents beyond the cutoff are counted. A cutoff is safe if so few
    would be seen with probability at most ``error`` / tests when the true share were
    ``risk`` / rules: an exact binomial bound with Bonferroni's correction. Then all rules
    together reject at most ``risk`` of a stratum's good documents, in all strata at once,
    with probability 1 - ``error``. A stratum with too few labels gets no cutoff and loses
    nothing. Contradicting labels of one document count as bad and are left out. Rows with one
    doc_id count once, by their worst values: copies are no further evidence.
    """
    good = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
            .groupBy("doc_id").agg(F.min("quality").alias("_good")).where("_good = 1"))
    held = (measured.where("n_words > 0").join(good, "doc_id").groupBy("_stratum", "doc_id")
            .agg(*[F.max(F.expr(share)).alias(f"_{name}") for name, share in RULES.items()])
            .select("_stratum", F.inline(F.array(*[
                F.struct(F.lit(name).alias("_rule"), F.col(f"_{name}").alias("_value")) for name in RULES]))))
    passed = F.lit(0)
    for cutoff in CUTOFFS:
        passed = passed + (F.col("_value") > cutoff).cast("int")
    counts = held.groupBy("_stratum", "_rule", passed.alias("_passed")).agg(F.count(F.lit(1)).alias("_rows"))
    totals = counts.groupBy("_stratum", "_rule").agg(
        F.sum("_rows").alias("_n"),
        *[F.coalesce(F.sum(F.when(F.col("_passed") > i, F.col("_rows"))), F.lit(0)).alias(f"_k{i}")
          for i in range(len(CUTOFFS))])
    tried = totals.select("_stratum", "_rule", "_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("cutoff"), F.col(f"_k{i}").alias("_k")) for i, c in enumerate(CUTOFFS)]))
        .alias("_t")).select("_stratum", "_rule", "_n", "_t.*")
    tests = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    tried = tried.withColumn("_tests", tests).withColumn("_tail", binomial_tail(F.col("_k"), F.col("_n"), risk / len(RULES)))
    return (tried.where(F.col("_tail") <= F.lit(error) / F.col("_tests"))
            .groupBy("_stratum", "_rule").agg(F.min("cutoff").alias("cutoff")))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their measures.

    A document fails the base rule with under 50 words or with more than half its words in
    repeated windows. Otherwise it is kept unless a measure exceeds its stratum's cutoff.
    """
    wide = cutoffs.groupBy("_stratum").agg(*[
        F.min(F.when(F.col("_rule") == name, F.col("cutoff"))).alias(f"_c_{name}") for name in RULES])
    beyond = F.lit(False)
    for name, share in RULES.items():
        beyond = beyond | F.coalesce(F.expr(f"n_words > 0 and {share.replace(' / n_words', ' / nullif(n_words, 0)').replace(' / n_lines', ' / nullif(n_lines, 0)')} > _c_{name}"), F.lit(False))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(wide, "_stratum", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~beyond)
            .drop(*[f"_c_{name}" for name in RULES]))


def _stratum(docs: DataFrame) -> Column:
    return F.coalesce(F.col("lang"), F.lit("")).alias("_stratum")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are.

    Texts are measured once: the rows and their measures are written to the shared folder,
    where the cutoffs read only the measures.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
                         "doc_id", "text", _stratum(docs))
    measured = stored(features(packed, ["_doc", "doc_id", "_stratum"]), "quality")
    cutoffs = risk_controlled_cutoffs(measured, labels)
    return judge(measured, cutoffs).where("kept").select("_doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    measured = stored(features(docs.select("doc_id", "text", _stratum(docs)), ["doc_id", "_stratum"]), "quality")
    return judge(measured, risk_controlled_cutoffs(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_marks")
