"""Commodity prices: quote parsing, the aligned panel, scaling and windows.

Quotes arrive one row per market, instrument and date. The panel aligns the
four instruments' closing prices by market and date. Scalers are per-market
min/max rows, joined back to the panel, so scaling is column arithmetic.
Time-ordered steps use windows partitioned by market: one market's series is
a calendar of trading days, bounded by the number of days, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.dates import parse_quote_date
from civicflow.functions.pinning import pinned
from civicflow.operators.sequences_frames import ordered_frames
from civicflow.session import checkpointed
from civicflow.sources.dimensions import broadcast_if_small

#: Quote file columns in file order, as the quote files name them.
QUOTE_COLUMNS = ["date", "close", "open", "high", "low", "volume", "return"]

#: Instrument names in the quote files and their panel column names.
INSTRUMENT_COLUMNS = [("CER", "CER"), ("natural_gas", "natural_gas"),
                      ("Newcastle_Coal", "coal"), ("WTI", "wti")]
SERIES = [c for _, c in INSTRUMENT_COLUMNS]
PANEL_ORDER = ["date"] + SERIES


def rename_quotes(quotes: DataFrame) -> DataFrame:
    """Name the seven quote columns by position, keeping market and instrument."""
    body = quotes.columns[2:2 + len(QUOTE_COLUMNS)]
    return quotes.select("market_id", "instrument",
                         *[F.col(c).alias(n) for c, n in zip(body, QUOTE_COLUMNS)])


def parse_quote_dates(quotes: DataFrame) -> DataFrame:
    return quotes.select("market_id", "instrument", "quote_date",
                         parse_quote_date(F.col("quote_date")).alias("parsed_date"))


def dated_quotes(quotes: DataFrame) -> DataFrame:
    """Renamed quotes with ``parsed_date`` (NULL when the date text is rejected)."""
    named = rename_quotes(quotes)
    # pinned: the panel filters on it, and the parse should run once per row
    return pinned(named, parsed_date=parse_quote_date(F.col("date")))


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    return dated_quotes(quotes).where(F.col("parsed_date").isNull()).drop("parsed_date")


def price_panel(quotes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per market, date and combination of one quote per instrument.

    Each instrument slice is read with its instrument filter pushed to the
    scan and hash-partitioned by (market, date); the three joins then reuse
    that partitioning, so every quote row is shuffled exactly once. A date
    missing from any instrument drops; a repeated date repeats the panel row.
    """
    dated = (dated_quotes(quotes).where(F.col("parsed_date").isNotNull())
             .select("market_id", F.col("parsed_date").alias("date"), "instrument", "close"))
    keyed = dated.repartition(num_partitions, "market_id", "date") if num_partitions else dated
    panel = None
    for instrument, column in INSTRUMENT_COLUMNS:
        part = keyed.where(F.col("instrument") == instrument).select(
            "market_id", "date", F.col("close").alias(column))
        panel = part if panel is None else panel.join(part, ["market_id", "date"], "inner")
    return panel.select("market_id", "date", *SERIES)


def ranges_wide(panel: DataFrame) -> DataFrame:
    """Per market: ``<series>_min`` and ``<series>_max`` for every series."""
    return panel.groupBy("market_id").agg(
        *[f(s).alias(f"{s}_{n}") for s in SERIES for f, n in ((F.min, "min"), (F.max, "max"))])


def price_ranges(panel: DataFrame) -> DataFrame:
    """Long form of the fitted min-max scaler: market, series, min and max."""
    wide = ranges_wide(panel)
    entries = F.array(*[F.struct(F.lit(s).alias("series"), F.col(f"{s}_min").alias("min_value"),
                                 F.col(f"{s}_max").alias("max_value")) for s in SERIES])
    return wide.select("market_id", F.inline(entries))


def _divisor(s: str) -> Column:
    span = F.col(f"{s}_max") - F.col(f"{s}_min")
    return F.when(span == 0, F.lit(1.0)).otherwise(span)


def _with_ranges(df: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """``df`` with its market's ranges: stored, size-checked and broadcast, so that the long
    table is not shuffled by its few markets."""
    return df.join(broadcast_if_small(checkpointed(ranges)), "market_id", how)


def minmax_scale(panel: DataFrame, ranges: DataFrame, series=SERIES) -> DataFrame:
    """``(x - min) / (max - min)`` per market; a zero range divides by 1."""
    j = _with_ranges(panel, ranges, "left")
    scaled = {s: (F.col(s) - F.col(f"{s}_min")) / _divisor(s) for s in series}
    return j.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in panel.columns])


def minmax_unscale(scaled: DataFrame, ranges: DataFrame, series=SERIES) -> DataFrame:
    """``s * (max - min) + min``: the inverse of :func:`minmax_scale`."""
    j = _with_ranges(scaled, ranges, "left")
    back = {s: F.col(s) * (F.col(f"{s}_max") - F.col(f"{s}_min")) + F.col(f"{s}_min")
            for s in series}
    return j.select(*[back[c].alias(c) if c in back else F.col(c) for c in scaled.columns])


def _with_market_ranges(panel: DataFrame) -> DataFrame:
    """Panel rows joined to their market's min and max per series.

    The ranges are an aggregation (partial per task, so a large market is
    never gathered in one task); ``panel`` should be materialised when it is
    expensive, since it is read twice.
    """
    return _with_ranges(panel, ranges_wide(panel), "left")


def scale_within_markets(panel: DataFrame) -> DataFrame:
    """Min-max scaled panel with ranges fitted on the panel itself."""
    j = _with_market_ranges(panel)
    return j.select("market_id", "date",
                    *[((F.col(s) - F.col(f"{s}_min")) / _divisor(s)).alias(s) for s in SERIES])


def scale_round_trip(panel: DataFrame) -> DataFrame:
    """Scale with the panel's own ranges and map back: ``s * (max - min) + min``."""
    j = _with_market_ranges(panel)
    scaled = {s: (F.col(s) - F.col(f"{s}_min")) / _divisor(s) for s in SERIES}
    return j.select("market_id", "date",
                    *[(scaled[s] * (F.col(f"{s}_max") - F.col(f"{s}_min")) + F.col(f"{s}_min")).alias(s)
                      for s in SERIES])


def log_prices(panel: DataFrame) -> DataFrame:
    """``ln(1 + x)`` of every series; NULL for NULL and for x <= -1."""
    return panel.select("market_id", "date",
                        *[F.when(F.col(s) > -1, F.log1p(s)).alias(s) for s in SERIES])


def input_correlation(panel: DataFrame) -> DataFrame:
    """Pearson correlation of the CER close with each input, per market and calendar year.

    One aggregation over the panel. A pair counts where both prices are there;
    fewer than two pairs, or a series constant over them, give NULL.
    """
    def correlation(s: str) -> Column:
        x, y = F.when(F.col(s).isNotNull(), F.col("CER")), F.when(F.col("CER").isNotNull(), F.col(s))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        r = F.try_divide(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x)), F.stddev_pop(y))
        return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias(s)

    return (panel.groupBy("market_id", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("panel_rows"), *[correlation(s) for s in ("natural_gas", "coal", "wti")]))


def panel_order_columns() -> list:
    """Row order of a market's panel: date, then the four series, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in PANEL_ORDER]


def _with_previous_row(panel: DataFrame, values: list[str], unit: str) -> DataFrame:
    framed = ordered_frames(panel, "market_id", panel_order_columns(), "date", SERIES + [
        v for v in values if v not in SERIES], 1, unit)
    return framed.withColumn("_p", F.try_element_at(F.col("_prev"), F.lit(-1)))


def first_difference(panel: DataFrame, unit: str = "month") -> DataFrame:
    """Each value minus the previous row's, per market in panel order.

    The previous row comes from chunked frames (see
    :func:`civicflow.operators.sequences_frames.ordered_frames`), so no task
    holds a whole market.
    """
    j = _with_previous_row(panel, SERIES, unit)
    return j.select("market_id", "date", *[(F.col(s) - F.col("_p")[s]).alias(s) for s in SERIES])


def scaled_log_difference(scaled: DataFrame, unit: str = "month") -> DataFrame:
    """Change of ``ln(1 + s)`` between consecutive rows of the scaled panel."""
    logs = scaled.select("market_id", "date", *SERIES,
                         *[F.when(F.col(s) > -1, F.log1p(s)).alias(f"_l_{s}") for s in SERIES])
    j = _with_previous_row(logs, [f"_l_{s}" for s in SERIES], unit)
    return j.select("market_id", "date",
                    *[(F.col(f"_l_{s}") - F.col("_p")[f"_l_{s}"]).alias(s) for s in SERIES])


def sliding_samples(scaled: DataFrame, inputs: list[str], target: list[str] | str,
                    size: int = 10, start="2022-01-01", unit: str = "month") -> DataFrame:
    """Window samples: the ``size`` previous rows as input, row ``t`` as target.

    Rows on or after ``start`` are numbered per market in panel order; a row
    at position ``t >= size`` yields sample ``t - size`` whose window holds
    rows ``t-size .. t-1`` (oldest first). NULLs stay inside the arrays.
    """
    from civicflow.functions.dates import as_date
    kept = scaled.where(F.col("date") >= F.lit(as_date(start)))
    framed = ordered_frames(kept, "market_id", panel_order_columns(), "date", SERIES, size, unit)
    window = F.transform(F.col("_prev"), lambda r: F.array(*[r[c].cast("double") for c in inputs]))
    tgt = (F.array(*[F.col(c).cast("double") for c in target]) if isinstance(target, list)
           else F.col(target).cast("double"))
    return (framed.where(F.col("_pos") >= size)
            .select("market_id", (F.col("_pos") - size).cast("int").alias("sample_index"), "date",
                    window.alias("window"), tgt.alias("target")))


def with_chronological_split(samples: DataFrame, test: float = 0.1, valid: float = 0.35) -> DataFrame:
    """Samples with ``split``: the last ``floor(n·test)`` of a market are
    'test'; of the remaining ``m``, the last ``floor(m·valid)`` are
    'validation', the rest 'train'. Products are binary floating point.
    ``samples`` is read twice and should be stored when it is expensive."""
    counts = checkpointed(samples.groupBy("market_id").agg(F.count(F.lit(1)).alias("n")))
    with_n = samples.join(broadcast_if_small(counts), "market_id", "inner")
    n_test = F.floor(F.col("n").cast("double") * F.lit(float(test)))
    m = F.col("n") - n_test
    n_valid = F.floor(m.cast("double") * F.lit(float(valid)))
    split = (F.when(F.col("sample_index") >= F.col("n") - n_test, F.lit("test"))
             .when(F.col("sample_index") >= m - n_valid, F.lit("validation"))
             .otherwise(F.lit("train")))
    return with_n.withColumn("split", split).drop("n")


def chronological_split(samples: DataFrame, test: float = 0.1, valid: float = 0.35) -> DataFrame:
    return with_chronological_split(samples, test, valid).select("market_id", "sample_index", "date",
                                                                 "split")


SCENARIO_SERIES = ["wti", "natural_gas", "coal"]


def scale_scenarios(scenarios: DataFrame, ranges: DataFrame) -> DataFrame:
    """Scenario inputs scaled with their market's ranges; not clipped."""
    j = _with_ranges(scenarios, ranges.select("market_id", *[f"{s}_{x}" for s in SCENARIO_SERIES
                                                              for x in ("min", "max")]), "left")
    return j.select("scenario_id", "market_id",
                    *[((F.col(s) - F.col(f"{s}_min")) / _divisor(s)).alias(s) for s in SCENARIO_SERIES])
