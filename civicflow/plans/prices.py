"""Price queries: quote parsing, the panel job, scaling, differences and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import price_models, walk_forward
from civicflow.operators import prices as ops
from civicflow.session import checkpointed, run_folder
from civicflow.sources.tables import read_table


def _quotes(spark, folder):
    return read_table(spark, folder, "price_quotes")


def parse_quote_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Quote date text read in either of its two forms."""
    return ops.parse_quote_dates(_quotes(spark, folder))


def panel(spark: SparkSession, folder: str) -> DataFrame:
    """The aligned price panel, computed lazily."""
    return ops.price_panel(_quotes(spark, folder))


def run_price_panel_prep(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Parse, quarantine rejected dates, align and write the panel sorted."""
    quotes = _quotes(spark, folder)
    ops.rejected_quotes(quotes).write.mode("overwrite").parquet(f"{out_dir}/rejected_quotes")
    (ops.price_panel(quotes).sortWithinPartitions("market_id", "date")
     .repartitionByRange("market_id", "date").sortWithinPartitions("market_id", "date")
     .write.mode("overwrite").parquet(f"{out_dir}/panel"))
    return {"panel": f"{out_dir}/panel", "rejected": f"{out_dir}/rejected_quotes"}


def price_panel_prep(spark: SparkSession, folder: str) -> DataFrame:
    """The price panel job; returns the written, sorted panel."""
    paths = run_price_panel_prep(spark, folder, run_folder(spark, "price_panel"))
    return spark.read.parquet(paths["panel"])


def price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max of each series per market."""
    return ops.price_ranges(panel(spark, folder))


def stored_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel materialised once (checkpoint), for queries that read it twice."""
    return checkpointed(panel(spark, folder))


def scaled_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The panel min-max scaled per market."""
    return ops.scale_within_markets(stored_panel(spark, folder))


def unscaled_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled values mapped back to prices (equals the panel)."""
    return ops.scale_round_trip(stored_panel(spark, folder))


def log_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The panel as ln(1 + price)."""
    return ops.log_prices(panel(spark, folder))


def price_first_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Row-over-row change of each series per market."""
    return ops.first_difference(stored_panel(spark, folder))


def scaled_log_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Row-over-row change of ln(1 + scaled price)."""
    return ops.scaled_log_difference(scaled_prices(spark, folder))


def panel_windows(spark: SparkSession, folder: str, size: int = 10, start="2022-01-01") -> DataFrame:
    """Ten previous scaled rows as input, the next row as target."""
    return ops.sliding_samples(scaled_prices(spark, folder), ops.SERIES, ops.SERIES, size, start)


def target_windows(spark: SparkSession, folder: str, size: int = 10, start="2022-01-01") -> DataFrame:
    """Ten previous rows of gas, coal and oil as input, the next CER as target."""
    return ops.sliding_samples(scaled_prices(spark, folder), ["natural_gas", "coal", "wti"], "CER",
                               size, start)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train, validation and test parts of each market's samples in time order."""
    samples = panel_windows(spark, folder).select("market_id", "sample_index", "date")
    return ops.chronological_split(checkpointed(samples))


def price_input_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely natural gas, coal and oil move with CER, per market and year."""
    return ops.input_correlation(panel(spark, folder))


def run_walk_forward(spark: SparkSession, folder: str, out_dir: str, least_rows: int = 30) -> DataFrame:
    """Refit the CER estimate each month, save its coefficients, and measure it on that month."""
    rows = walk_forward.complete_rows(stored_panel(spark, folder))
    (walk_forward.fit_months(walk_forward.monthly_moments(rows), least_rows)
     .write.mode("overwrite").parquet(f"{out_dir}/coefficients"))
    return walk_forward.monthly_errors(rows, spark.read.parquet(f"{out_dir}/coefficients"))


def price_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Error per market and month of the CER estimate fitted on all earlier prices."""
    return run_walk_forward(spark, folder, run_folder(spark, "price_walk_forward"))


def run_scenario_prices(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Align the quotes, fit and save a line per market, then price the scenarios with them."""
    paths = run_price_panel_prep(spark, folder, out_dir)
    price_models.fit_lines(spark.read.parquet(paths["panel"])).write.mode("overwrite").parquet(f"{out_dir}/lines")
    return price_with_saved_lines(spark, read_table(spark, folder, "price_scenarios"), f"{out_dir}/lines")


def price_with_saved_lines(spark: SparkSession, scenarios: DataFrame, lines_dir: str) -> DataFrame:
    """Price scenarios with lines that an earlier run saved; nothing is fitted."""
    return price_models.price_scenarios(scenarios, spark.read.parquet(lines_dir))


def scenario_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """CER price of every what-if scenario, from models saved and read back."""
    return run_scenario_prices(spark, folder, run_folder(spark, "scenario_prices"))


def run_forecasts(spark: SparkSession, folder: str, out_dir: str, least_rows: int = 50) -> dict[str, str]:
    """Fit and save the next-day models, forecast with them, and report what they gain.

    Writes ``trials`` (validation error per market, series and number of lags), ``models``,
    ``forecasts`` (all days) and ``gain`` (per series, on test days).
    """
    paths = {name: f"{out_dir}/{name}" for name in ("days", "fits", "trials", "models", "forecasts", "gain")}
    price_models.daily_rows(panel(spark, folder), least_rows).write.mode("overwrite").parquet(paths["days"])
    days = spark.read.parquet(paths["days"])
    price_models.fit_forecasters(days).write.mode("overwrite").parquet(paths["fits"])
    fits = spark.read.parquet(paths["fits"])
    fits.select("market_id", "series", "lags", "validation_error", "chosen").write.mode("overwrite").parquet(paths["trials"])
    (fits.where("chosen").select("market_id", "series", "lags", "intercept", "coefficients", "scales")
     .write.mode("overwrite").parquet(paths["models"]))
    price_models.forecast_next(days, spark.read.parquet(paths["models"])).write.mode("overwrite").parquet(paths["forecasts"])
    tested = spark.read.parquet(paths["forecasts"]).where("part = 'test'")
    price_models.forecast_gain(tested).write.mode("overwrite").parquet(paths["gain"])
    return paths


def next_day_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """The next price of every market and series after each test day and the day before them."""
    paths = run_forecasts(spark, folder, run_folder(spark, "next_day_prices"))
    return (spark.read.parquet(paths["forecasts"]).where("part = 'test' or next_date is null")
            .select("market_id", "series", "last_date", "last_price", "next_date", "actual", "forecast"))


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and predicted prices per market, date, instrument and split, for plots."""
    paths = run_forecasts(spark, folder, run_folder(spark, "next_day_prices"))
    return spark.read.parquet(paths["forecasts"]).where("part is not null").select(
        "market_id", F.col("next_date").alias("date"), F.col("series").alias("instrument"), F.col("part").alias("split"),
        "actual", F.col("forecast").alias("predicted"))


def scaled_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """What-if inputs scaled with their market's ranges."""
    return ops.scale_scenarios(read_table(spark, folder, "price_scenarios"),
                               ops.ranges_wide(panel(spark, folder)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NORM = "trim(regexp_replace(quote_date, '\\s+', ' ', 'g'))"
_ISO = "'^(\\d{4})- (\\d{1,2})- (\\d{1,2})$'"
_NAMED = "'^([A-Za-z]{3}) (\\d{1,2}), (\\d{4})$'"

PARSE_QUOTE_DATES_SQL = f"""
WITH n AS (SELECT market_id, instrument, quote_date, {_NORM} AS t FROM price_quotes)
SELECT market_id, instrument, quote_date,
  CASE WHEN regexp_matches(t, {_ISO}) THEN
         try_strptime(regexp_extract(t, {_ISO}, 1) || '-' || lpad(regexp_extract(t, {_ISO}, 2), 2, '0')
                      || '-' || lpad(regexp_extract(t, {_ISO}, 3), 2, '0'), '%Y-%m-%d')::DATE
       WHEN regexp_matches(t, {_NAMED}) THEN
         try_strptime(regexp_extract(t, {_NAMED}, 3) || '-'
             || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                        lower(regexp_extract(t, {_NAMED}, 1))) AS VARCHAR), 2, '0')
             || '-' || lpad(regexp_extract(t, {_NAMED}, 2), 2, '0'), '%Y-%m-%d')::DATE
  END AS parsed_date
FROM n
"""

PRICE_PANEL_SQL = f"""
WITH q AS (SELECT market_id, instrument, close, {_NORM} AS t FROM price_quotes),
d AS (SELECT market_id, instrument, close,
        CASE WHEN regexp_matches(t, {_ISO}) THEN
               try_strptime(regexp_extract(t, {_ISO}, 1) || '-' || lpad(regexp_extract(t, {_ISO}, 2), 2, '0')
                            || '-' || lpad(regexp_extract(t, {_ISO}, 3), 2, '0'), '%Y-%m-%d')::DATE
             WHEN regexp_matches(t, {_NAMED}) THEN
               try_strptime(regexp_extract(t, {_NAMED}, 3) || '-'
                   || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                              lower(regexp_extract(t, {_NAMED}, 1))) AS VARCHAR), 2, '0')
                   || '-' || lpad(regexp_extract(t, {_NAMED}, 2), 2, '0'), '%Y-%m-%d')::DATE
        END AS date FROM q)
SELECT a.market_id, a.date, a.close AS CER, b.close AS natural_gas, c.close AS coal, e.close AS wti
FROM d a
JOIN d b ON b.market_id = a.market_id AND b.date = a.date AND b.instrument = 'natural_gas'
JOIN d c ON c.market_id = a.market_id AND c.date = a.date AND c.instrument = 'Newcastle_Coal'
JOIN d e ON e.market_id = a.market_id AND e.date = a.date AND e.instrument = 'WTI'
WHERE a.instrument = 'CER' AND a.date IS NOT NULL
"""

PRICE_RANGES_SQL = f"""
WITH p AS ({PRICE_PANEL_SQL})
SELECT market_id, 'CER' AS series, min(CER) AS min_value, max(CER) AS max_value FROM p GROUP BY 1
UNION ALL SELECT market_id, 'natural_gas', min(natural_gas), max(natural_gas) FROM p GROUP BY 1
UNION ALL SELECT market_id, 'coal', min(coal), max(coal) FROM p GROUP BY 1
UNION ALL SELECT market_id, 'wti', min(wti), max(wti) FROM p GROUP BY 1
"""

_RANGES = """SELECT market_id, min(CER) AS cmn, max(CER) AS cmx, min(natural_gas) AS gmn,
  max(natural_gas) AS gmx, min(coal) AS kmn, max(coal) AS kmx, min(wti) AS wmn, max(wti) AS wmx
  FROM p GROUP BY 1"""


def _scaled(x, mn, mx):
    return f"({x} - {mn}) / CASE WHEN {mx} = {mn} THEN 1 ELSE {mx} - {mn} END"


SCALED_PRICES_SQL = f"""
WITH p AS ({PRICE_PANEL_SQL}), r AS ({_RANGES})
SELECT p.market_id, p.date, {_scaled('CER', 'cmn', 'cmx')} AS CER,
       {_scaled('natural_gas', 'gmn', 'gmx')} AS natural_gas, {_scaled('coal', 'kmn', 'kmx')} AS coal,
       {_scaled('wti', 'wmn', 'wmx')} AS wti
FROM p JOIN r USING (market_id)
"""



def _correlation(s):
    both = f"FILTER (WHERE CER IS NOT NULL AND {s} IS NOT NULL)"
    return (f"CASE WHEN min(CER) {both} < max(CER) {both} AND min({s}) {both} < max({s}) {both} "
            f"THEN corr(CER, {s}) END AS {s}")


PRICE_INPUT_CORRELATION_SQL = f"""
SELECT market_id, CAST(year(date) AS INTEGER) AS year, count(*) AS panel_rows,
       {_correlation('natural_gas')}, {_correlation('coal')}, {_correlation('wti')}
FROM ({PRICE_PANEL_SQL}) p GROUP BY 1, 2
"""

LOG_PRICES_SQL = f"""
SELECT market_id, date,
  CASE WHEN CER > -1 THEN ln(1 + CER) END AS CER,
  CASE WHEN natural_gas > -1 THEN ln(1 + natural_gas) END AS natural_gas,
  CASE WHEN coal > -1 THEN ln(1 + coal) END AS coal,
  CASE WHEN wti > -1 THEN ln(1 + wti) END AS wti
FROM ({PRICE_PANEL_SQL}) p
"""

_W = ("OVER (PARTITION BY market_id ORDER BY date NULLS FIRST, CER NULLS FIRST, "
      "natural_gas NULLS FIRST, coal NULLS FIRST, wti NULLS FIRST)")

PRICE_FIRST_DIFFERENCE_SQL = f"""
SELECT market_id, date, CER - lag(CER) {_W} AS CER, natural_gas - lag(natural_gas) {_W} AS natural_gas,
       coal - lag(coal) {_W} AS coal, wti - lag(wti) {_W} AS wti
FROM ({PRICE_PANEL_SQL}) p
"""

SCALED_LOG_DIFFERENCE_SQL = f"""
SELECT market_id, date,
  ln(1 + CER) - lag(ln(1 + CER)) {_W} AS CER,
  ln(1 + natural_gas) - lag(ln(1 + natural_gas)) {_W} AS natural_gas,
  ln(1 + coal) - lag(ln(1 + coal)) {_W} AS coal,
  ln(1 + wti) - lag(ln(1 + wti)) {_W} AS wti
FROM ({SCALED_PRICES_SQL}) s
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH s AS (SELECT market_id, date, CAST(row_number() {_W} - 1 AS INTEGER) AS t
           FROM ({SCALED_PRICES_SQL}) x WHERE date >= DATE '2022-01-01'),
w AS (SELECT market_id, t - 10 AS sample_index, date, count(*) OVER (PARTITION BY market_id) AS n
      FROM s WHERE t >= 10),
k AS (SELECT *, floor(n * 0.1::DOUBLE) AS nt FROM w)
SELECT market_id, CAST(sample_index AS INTEGER) AS sample_index, date,
  CASE WHEN sample_index >= n - nt THEN 'test'
       WHEN sample_index >= (n - nt) - floor((n - nt) * 0.35::DOUBLE) THEN 'validation'
       ELSE 'train' END AS split
FROM k
"""

SCALED_SCENARIOS_SQL = f"""
WITH p AS ({PRICE_PANEL_SQL}), r AS ({_RANGES})
SELECT s.scenario_id, s.market_id, {_scaled('s.wti', 'wmn', 'wmx')} AS wti,
       {_scaled('s.natural_gas', 'gmn', 'gmx')} AS natural_gas, {_scaled('s.coal', 'kmn', 'kmx')} AS coal
FROM price_scenarios s LEFT JOIN r USING (market_id)
"""
