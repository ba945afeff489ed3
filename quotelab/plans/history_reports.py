"""Reports over the clean archive history.

Each function reads the input tables from ``data_dir`` and returns a lazy
DataFrame; nothing is collected. The clean history is the archive typed,
restricted to tracked instruments and reduced to the first line of each
(isin, exchange minute).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import analytics, distribution, history, stats, studies, trading
from quotelab.operators.profiles import cluster_profiles, hourly_profiles
from quotelab.functions.timefmt import utc_date, utc_hour
from quotelab.operators.joins import with_instrument
from quotelab.session import use_utc
from quotelab.sources.tables import read_archive, read_instruments, read_sessions


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated archive history of the tracked instruments."""
    use_utc(spark)
    return history.archive_history(read_archive(spark, data_dir), read_instruments(spark, data_dir))


def _history_with(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    h = clean_history(spark, data_dir)
    return with_instrument(h, read_instruments(spark, data_dir), *cols)


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread statistics per instrument and UTC hour of day, all days pooled."""
    return stats.hourly_stats(clean_history(spark, data_dir))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC hour of day and UTC date each timed clean-history quote
    falls in, the buckets of the hourly and daily statistics."""
    return history.timed(clean_history(spark, data_dir)).select(
        "isin",
        "exchange_ts",
        utc_hour(F.col("exchange_ts")).alias("hour"),
        utc_date(F.col("exchange_ts")).alias("date"),
        "spread_pct",
    )


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread statistics per instrument and UTC date."""
    return stats.daily_stats(clean_history(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall rounded spread summary per instrument."""
    return stats.summary_stats(clean_history(spark, data_dir))


def local_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics by the venue's local hour."""
    return stats.local_hourly_stats(_history_with(spark, data_dir, "tz"))


def local_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics by the venue's local date."""
    return stats.local_daily_stats(_history_with(spark, data_dir, "tz"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spread by venue-local weekday and hour."""
    return stats.weekday_hour_profile(_history_with(spark, data_dir, "tz"))


def spread_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spread by venue, instrument and UTC month with all subtotals."""
    return stats.spread_rollup(_history_with(spark, data_dir, "mic"))


def venue_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreads per venue and local hour, pooling the venue's instruments."""
    return stats.venue_hourly_stats(_history_with(spark, data_dir, "mic", "tz"))


def crossed_locked_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locked and crossed quote counts per instrument and UTC day."""
    return stats.crossed_locked_quotes(clean_history(spark, data_dir))


def capture_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture-time lag behind the exchange time per instrument and UTC day."""
    return stats.capture_latency_stats(clean_history(spark, data_dir))


def exact_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the spread per instrument and UTC day."""
    return stats.exact_daily_median(clean_history(spark, data_dir))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate spread percentiles per instrument and UTC hour."""
    return stats.approx_spread_quantiles(clean_history(spark, data_dir))


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history numbered in exchange-time order per instrument."""
    h = history.chronological_order(clean_history(spark, data_dir))
    return h.select("isin", "position", "exchange_ts", "observed_ts", "bid", "ask", "spread_pct")


def intraday_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed spread points beside the instrument's overall mean."""
    return distribution.intraday_series(clean_history(spark, data_dir))


def spread_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin spread histogram per instrument."""
    return distribution.spread_histogram(clean_history(spark, data_dir))


def spread_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curve of the spread per instrument."""
    return distribution.spread_kde(clean_history(spark, data_dir))


def hourly_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean spread with one-deviation error bars."""
    return distribution.hourly_error_bars(clean_history(spark, data_dir))


def rolling_spread_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-minute mean spread beside every timed quote."""
    return analytics.rolling_spread_mean(clean_history(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midprice moves above 2% between consecutive quotes."""
    return analytics.price_jumps(clean_history(spark, data_dir))


def widest_spread_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 widest-spread minutes of every instrument."""
    return analytics.widest_spread_minutes(clean_history(spark, data_dir))


def last_outside_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes whose last price lies outside the bid-ask range."""
    return analytics.last_outside_quote(clean_history(spark, data_dir))


def instrument_summary_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall summary with each instrument's descriptive columns; an
    instrument without history gets null statistics and 0 observations."""
    use_utc(spark)
    inst = read_instruments(spark, data_dir).select("isin", "name", "ticker", "mic", "currency")
    summary = stats.summary_stats(clean_history(spark, data_dir))
    return inst.join(summary, "isin", "left").select(
        "isin",
        "name",
        "ticker",
        "mic",
        "currency",
        "spread_pct_mean",
        "spread_pct_std",
        "spread_abs_mean",
        F.coalesce(F.col("n_observations"), F.lit(0)).cast("long").alias("n_observations"),
    )


def spread_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments grouped by the shape of their local-hour spread profile,
    with each instrument's venue."""
    local = stats.local_hourly_stats(_history_with(spark, data_dir, "tz"))
    clusters = cluster_profiles(hourly_profiles(local))
    mics = read_instruments(spark, data_dir).select("isin", "mic")
    return clusters.join(mics, "isin").select("isin", "mic", "cluster", "n_hours", "peak_hour", "cheapest_hour", "profile")


# ----------------------------------------------------------------- studies


def _timed_spreads(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """History rows with an exchange time and a spread, and instrument columns."""
    return history.timed(_history_with(spark, data_dir, *cols)).where("spread_pct is not null")


def time_weighted_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spread per instrument and session, each quote weighted by how long it held."""
    return studies.time_weighted_spreads(_timed_spreads(spark, data_dir, "mic"), read_sessions(spark, data_dir))


def venue_open_auction_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreads in the first five minutes of each venue's sessions and in the rest."""
    return studies.opening_spreads(_timed_spreads(spark, data_dir, "mic"), read_sessions(spark, data_dir))


def market_overlap_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument's spreads while another venue is open too, and while it is closed."""
    return studies.overlap_spreads(_timed_spreads(spark, data_dir, "mic"), read_sessions(spark, data_dir))


def spread_volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an instrument's mean spread leaves the band of its 20 days before."""
    return studies.days_outside_band(daily_stats(spark, data_dir))


def cheapest_hour_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trading in the recently cheapest local hour would have cost per instrument."""
    return studies.cheapest_hour_backtest(_timed_spreads(spark, data_dir, "tz"))


def spread_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly spreads of the last 20 days, forecast from the days before them."""
    return studies.spread_forecast(_timed_spreads(spark, data_dir, "tz"))


def cheaper_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each instrument, the one that moves most like it among those with a narrower spread."""
    return trading.cheaper_substitutes(_timed_spreads(spark, data_dir).where("bid > 0 and ask > 0"))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the history reports return. Tests compare the jobs with it.
# ``exchange_ts`` / ``observed_ts`` are naive UTC; ``*_tz`` keep the instant.
CLEAN_HISTORY_SQL = r"""
WITH typed AS (
  SELECT file_path, line_no, isin,
    CASE WHEN regexp_full_match(timestamp_local,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}')
      THEN TRY_CAST(timestamp_local AS TIMESTAMPTZ) END AS observed_tz,
    CASE WHEN regexp_full_match(timestamp_euronext,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}')
      THEN TRY_CAST(timestamp_euronext AS TIMESTAMPTZ) END AS exchange_tz,
    CASE WHEN regexp_full_match(trim(bid), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(bid) AS DOUBLE) END AS bid,
    CASE WHEN regexp_full_match(trim(ask), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(ask) AS DOUBLE) END AS ask,
    CASE WHEN regexp_full_match(trim(last), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(last) AS DOUBLE) END AS last,
    CASE WHEN regexp_full_match(trim(spread_abs), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(spread_abs) AS DOUBLE) END AS spread_abs,
    CASE WHEN regexp_full_match(trim(spread_pct), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(spread_pct) AS DOUBLE) END AS spread_pct
  FROM quote_archive
  WHERE isin IN (SELECT isin FROM instruments)
),
history AS (
  SELECT *, timezone('UTC', observed_tz) AS observed_ts, timezone('UTC', exchange_tz) AS exchange_ts
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY isin, exchange_tz ORDER BY file_path, line_no) = 1
)
"""

HOURLY_STATS_SQL = CLEAN_HISTORY_SQL + """
SELECT isin, CAST(hour(exchange_ts) AS INTEGER) AS hour,
  avg(spread_pct) AS spread_pct_mean, min(spread_pct) AS spread_pct_min,
  max(spread_pct) AS spread_pct_max, stddev_samp(spread_pct) AS spread_pct_std,
  count(spread_pct) AS n_observations
FROM history WHERE exchange_ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_STATS_SQL = CLEAN_HISTORY_SQL + """
SELECT isin, CAST(exchange_ts AS DATE) AS date,
  avg(spread_pct) AS spread_pct_mean, min(spread_pct) AS spread_pct_min,
  max(spread_pct) AS spread_pct_max, count(spread_pct) AS n_observations
FROM history WHERE exchange_ts IS NOT NULL GROUP BY 1, 2
"""

SUMMARY_STATS_SQL = CLEAN_HISTORY_SQL + """
SELECT isin,
  round(avg(spread_pct), 4) AS spread_pct_mean, round(min(spread_pct), 4) AS spread_pct_min,
  round(max(spread_pct), 4) AS spread_pct_max, round(stddev_samp(spread_pct), 4) AS spread_pct_std,
  round(avg(spread_abs), 6) AS spread_abs_mean, count(*) AS n_observations,
  strftime(min(exchange_ts), '%Y-%m-%d %H:%M:%S') || '+00:00' AS date_start,
  strftime(max(exchange_ts), '%Y-%m-%d %H:%M:%S') || '+00:00' AS date_end
FROM history GROUP BY 1
"""

LOCAL_HOURLY_STATS_SQL = CLEAN_HISTORY_SQL + """
SELECT h.isin, CAST(hour(timezone(i.tz, h.exchange_tz)) AS INTEGER) AS hour,
  avg(spread_pct) AS spread_pct_mean, min(spread_pct) AS spread_pct_min,
  max(spread_pct) AS spread_pct_max, stddev_samp(spread_pct) AS spread_pct_std,
  count(spread_pct) AS n_observations
FROM history h JOIN instruments i USING (isin)
WHERE h.exchange_ts IS NOT NULL GROUP BY 1, 2
"""

WEEKDAY_HOUR_PROFILE_SQL = CLEAN_HISTORY_SQL + """
SELECT h.isin, CAST(isodow(timezone(i.tz, h.exchange_tz)) AS INTEGER) AS weekday,
  CAST(hour(timezone(i.tz, h.exchange_tz)) AS INTEGER) AS hour,
  avg(spread_pct) AS spread_pct_mean, count(spread_pct) AS n_observations
FROM history h JOIN instruments i USING (isin)
WHERE h.exchange_ts IS NOT NULL AND h.spread_pct IS NOT NULL GROUP BY 1, 2, 3
"""

CROSSED_LOCKED_QUOTES_SQL = CLEAN_HISTORY_SQL + """
SELECT isin, CAST(exchange_ts AS DATE) AS date, count(*) AS n_quotes,
  count(*) FILTER (WHERE ask = bid) AS n_locked, count(*) FILTER (WHERE ask < bid) AS n_crossed,
  count(*) FILTER (WHERE ask < bid) / count(*) AS crossed_share
FROM history WHERE exchange_ts IS NOT NULL GROUP BY 1, 2
"""

EXACT_DAILY_MEDIAN_SQL = CLEAN_HISTORY_SQL + """
SELECT isin, CAST(exchange_ts AS DATE) AS date, count(*) AS n,
  quantile_cont(spread_pct, 0.25) AS p25, quantile_cont(spread_pct, 0.5) AS median,
  quantile_cont(spread_pct, 0.75) AS p75
FROM history WHERE exchange_ts IS NOT NULL AND spread_pct IS NOT NULL GROUP BY 1, 2
"""

WIDEST_SPREAD_MINUTES_SQL = CLEAN_HISTORY_SQL + """
SELECT isin, CAST(rank AS INTEGER) AS rank, exchange_ts, spread_pct, bid, ask, observed_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY isin ORDER BY spread_pct DESC, exchange_ts) AS rank
  FROM history WHERE exchange_ts IS NOT NULL AND spread_pct IS NOT NULL)
WHERE rank <= 20
"""

CHRONOLOGICAL_ORDER_SQL = CLEAN_HISTORY_SQL + """
SELECT isin, row_number() OVER (PARTITION BY isin ORDER BY exchange_ts NULLS LAST) - 1 AS position,
  exchange_ts, observed_ts, bid, ask, spread_pct
FROM history
"""

ROLLING_SPREAD_MEAN_SQL = CLEAN_HISTORY_SQL + """
SELECT a.isin, a.exchange_ts, any_value(a.spread_pct) AS spread_pct,
  avg(b.spread_pct) AS window_mean, count(b.spread_pct) AS window_n
FROM history a JOIN history b
  ON a.isin = b.isin AND b.exchange_ts > a.exchange_ts - INTERVAL 30 MINUTE
  AND b.exchange_ts <= a.exchange_ts
WHERE a.exchange_ts IS NOT NULL AND b.exchange_ts IS NOT NULL
GROUP BY a.isin, a.exchange_ts
"""

PRICE_JUMPS_SQL = CLEAN_HISTORY_SQL + """
SELECT isin, exchange_ts, prev_ts, prev_mid, mid, mid / prev_mid - 1 AS change,
  epoch_us(exchange_ts) / 1e6 - epoch_us(prev_ts) / 1e6 AS gap_s
FROM (
  SELECT isin, exchange_ts, (bid + ask) / 2 AS mid,
    lag(exchange_ts) OVER w AS prev_ts, lag((bid + ask) / 2) OVER w AS prev_mid
  FROM history WHERE exchange_ts IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
  WINDOW w AS (PARTITION BY isin ORDER BY exchange_ts))
WHERE prev_mid IS NOT NULL AND prev_mid <> 0 AND abs(mid / prev_mid - 1) > 0.02
"""

TIME_WEIGHTED_SPREADS_SQL = CLEAN_HISTORY_SQL + """,
quotes AS (
  SELECT h.isin, s.session_date, h.spread_pct,
    epoch(coalesce(lead(h.exchange_tz) OVER (PARTITION BY h.isin, s.session_date ORDER BY h.exchange_tz),
      s.market_close) - h.exchange_tz) AS held
  FROM history h JOIN instruments i USING (isin)
  JOIN (SELECT DISTINCT mic, session_date, market_open, market_close FROM trading_sessions) s
    ON s.mic = i.mic AND h.exchange_tz BETWEEN s.market_open AND s.market_close
  WHERE h.spread_pct IS NOT NULL
)
SELECT isin, session_date, count(*) AS n_quotes, sum(held) AS covered_s,
  CASE WHEN sum(held) > 0 THEN sum(held * spread_pct) / sum(held) END AS spread_pct_twa,
  avg(spread_pct) AS spread_pct_mean
FROM quotes GROUP BY 1, 2
"""

SPREAD_VOLATILITY_REGIMES_SQL = CLEAN_HISTORY_SQL + """,
days AS (
  SELECT isin, CAST(exchange_ts AS DATE) AS date, avg(spread_pct) AS day_mean, count(spread_pct) AS n_observations
  FROM history WHERE exchange_ts IS NOT NULL GROUP BY 1, 2 HAVING count(spread_pct) > 0
),
bands AS (
  SELECT *, avg(day_mean) OVER before AS band_mean, stddev_samp(day_mean) OVER before AS band_std,
    count(*) OVER before AS earlier
  FROM days
  WINDOW before AS (PARTITION BY isin ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT isin, date, day_mean, band_mean, band_std, n_observations,
  CASE WHEN day_mean > band_mean THEN 'above' ELSE 'below' END AS side
FROM bands WHERE earlier = 20 AND abs(day_mean - band_mean) > 2 * band_std + 1e-9
"""

CHEAPEST_HOUR_BACKTEST_SQL = CLEAN_HISTORY_SQL + """,
quotes AS (
  SELECT h.isin, CAST(timezone(i.tz, exchange_tz) AS DATE) AS date, hour(timezone(i.tz, exchange_tz)) AS hour,
    h.spread_pct AS spread
  FROM history h JOIN instruments i USING (isin) WHERE exchange_tz IS NOT NULL AND spread_pct IS NOT NULL
),
days AS (
  SELECT isin, date, avg(spread) AS day, row_number() OVER (PARTITION BY isin ORDER BY date) AS number
  FROM quotes GROUP BY 1, 2
),
recent AS (
  SELECT d.isin, d.date, d.day, q.hour, round(avg(q.spread), 9) AS mean
  FROM days d JOIN days e ON e.isin = d.isin AND e.number BETWEEN d.number - 20 AND d.number - 1
  JOIN quotes q ON q.isin = e.isin AND q.date = e.date
  WHERE d.number > 20 GROUP BY ALL
),
picks AS (
  SELECT * FROM recent QUALIFY row_number() OVER (PARTITION BY isin, date ORDER BY mean, hour) = 1
),
tested AS (
  SELECT p.isin, p.date, p.day, avg(q.spread) AS picked
  FROM picks p JOIN quotes q ON q.isin = p.isin AND q.date = p.date AND q.hour = p.hour GROUP BY ALL
)
SELECT isin, count(*) AS n_days, avg(picked) AS picked_spread, avg(day) AS day_spread,
  count(*) FILTER (picked < day - 1e-9) AS n_cheaper
FROM tested GROUP BY 1
"""

VENUE_OPEN_AUCTION_SPREADS_SQL = CLEAN_HISTORY_SQL + """,
quotes AS (
  SELECT DISTINCT i.mic, h.isin, h.exchange_tz, h.spread_pct, h.observed_tz < s.market_open + INTERVAL 5 MINUTE AS early
  FROM history h JOIN instruments i USING (isin)
  JOIN trading_sessions s ON s.mic = i.mic AND h.observed_tz BETWEEN s.market_open AND s.market_close
  WHERE h.exchange_tz IS NOT NULL AND h.spread_pct IS NOT NULL
)
SELECT mic, count(*) FILTER (early) AS n_open, avg(spread_pct) FILTER (early) AS open_spread_mean,
  count(*) FILTER (NOT early) AS n_rest, avg(spread_pct) FILTER (NOT early) AS rest_spread_mean
FROM quotes GROUP BY 1
"""

MARKET_OVERLAP_SPREADS_SQL = CLEAN_HISTORY_SQL + """,
sessions AS (SELECT DISTINCT mic, session_date, market_open, market_close FROM trading_sessions),
quotes AS (
  SELECT h.isin, o.mic AS other_mic, h.spread_pct, h.exchange_tz BETWEEN o.market_open AND o.market_close AS both_open
  FROM history h JOIN instruments i USING (isin)
  JOIN sessions s ON s.mic = i.mic AND h.exchange_tz BETWEEN s.market_open AND s.market_close
  JOIN sessions o ON o.session_date = s.session_date AND o.mic <> i.mic
  WHERE h.spread_pct IS NOT NULL
)
SELECT isin, other_mic, count(*) FILTER (both_open) AS n_shared, avg(spread_pct) FILTER (both_open) AS shared_spread_mean,
  count(*) FILTER (NOT both_open) AS n_alone, avg(spread_pct) FILTER (NOT both_open) AS alone_spread_mean
FROM quotes GROUP BY 1, 2
"""

CHEAPER_SUBSTITUTES_SQL = CLEAN_HISTORY_SQL + """,
quotes AS (
  SELECT * FROM history WHERE exchange_ts IS NOT NULL AND spread_pct IS NOT NULL AND bid > 0 AND ask > 0
),
days AS (
  SELECT isin, CAST(exchange_ts AS DATE) AS date, arg_max((bid + ask) / 2, exchange_ts) AS price FROM quotes GROUP BY 1, 2
),
returns AS (
  SELECT isin, date, lag(date) OVER days_of AS start, ln(price / lag(price) OVER days_of) AS value
  FROM days WINDOW days_of AS (PARTITION BY isin ORDER BY date)
),
means AS (SELECT isin, avg(spread_pct) AS spread_mean FROM quotes GROUP BY 1),
pairs AS (
  SELECT a.isin, b.isin AS substitute, corr(a.value, b.value) AS correlation, count(*) AS n_returns
  FROM returns a JOIN returns b ON a.start = b.start AND a.date = b.date AND a.isin <> b.isin
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT p.isin, substitute, correlation, n_returns, m.spread_mean, s.spread_mean AS substitute_spread_mean
FROM pairs p JOIN means m ON m.isin = p.isin JOIN means s ON s.isin = p.substitute
WHERE s.spread_mean < m.spread_mean - 1e-9 AND correlation IS NOT NULL AND NOT isnan(correlation)
QUALIFY row_number() OVER (PARTITION BY p.isin ORDER BY round(correlation, 9) DESC, substitute) = 1
"""
