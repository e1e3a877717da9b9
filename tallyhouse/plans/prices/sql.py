"""DuckDB SQL equivalents of the price reports."""

DAILY_VALUES = """
daily_values AS (
    SELECT ticker, date, variable_name, value FROM stock_price_timeseries
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND isfinite(value)
      AND (value > 0 OR value = 0 AND variable_name = 'Nasdaq Volume')
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date, variable_name ORDER BY received_at DESC, value DESC) = 1),
closes AS (
    SELECT ticker, date, value AS close,
        value / lag(value) OVER (PARTITION BY ticker ORDER BY date) AS ratio
    FROM daily_values WHERE variable_name = 'Post-Market Close'),
ratios AS (SELECT ticker, date, ratio FROM closes WHERE ratio IS NOT NULL),
volumes AS (
    SELECT ticker, date, value AS volume FROM daily_values WHERE variable_name = 'Nasdaq Volume')
"""

COMPANY_TRENDS = """
trends AS (
    SELECT variable_name, primary_ticker, company_name, date, value,
        value / nullif(lag(value) OVER series, 0) AS ratio,
        avg(value) OVER (series ROWS 4 PRECEDING) AS mean
    FROM stock_price_timeseries JOIN company_metadata ON ticker = primary_ticker
    WINDOW series AS (PARTITION BY variable_name, ticker ORDER BY date, value, company_name))
"""

PRICE_PERFORMANCE = f"""
WITH {COMPANY_TRENDS}
SELECT primary_ticker, company_name, date, value AS post_market_close, ratio AS daily_return,
    mean AS five_day_moving_avg_price
FROM trends WHERE variable_name = 'Post-Market Close'
"""

VOLUME_CHANGE = f"""
WITH {COMPANY_TRENDS}
SELECT primary_ticker, company_name, date, value AS nasdaq_volume, ratio AS volume_change
FROM trends WHERE variable_name = 'Nasdaq Volume'
"""

MONTHLY_PRICE_BARS = f"""
WITH {DAILY_VALUES}
SELECT ticker, date_trunc('month', date)::DATE AS month_start,
    first(value ORDER BY date) FILTER (variable_name = 'Session Open') AS open_price,
    max(value) FILTER (variable_name = 'Session High') AS high_price,
    min(value) FILTER (variable_name = 'Session Low') AS low_price,
    last(value ORDER BY date) FILTER (variable_name = 'Post-Market Close') AS close_price,
    sum(value) FILTER (variable_name = 'Nasdaq Volume') AS volume,
    count(*) FILTER (variable_name = 'Post-Market Close') AS close_days
FROM daily_values
WHERE variable_name IN (
    'Session Open', 'Session High', 'Session Low', 'Post-Market Close', 'Nasdaq Volume')
GROUP BY 1, 2
"""

TICKER_RISK_SUMMARY = f"""
WITH {DAILY_VALUES},
falls AS (
    SELECT *, close / max(close) OVER (PARTITION BY ticker ORDER BY date) AS of_peak FROM closes)
SELECT ticker, count(*) AS close_days,
    last(close ORDER BY date) / first(close ORDER BY date) AS total_ratio,
    stddev_samp(ratio) AS volatility, min(of_peak) AS trough_ratio,
    first(date ORDER BY of_peak, date) AS trough_date
FROM falls GROUP BY ticker
"""

VOLUME_SPIKES = f"""
WITH {DAILY_VALUES}
SELECT ticker, date, volume, avg(volume) OVER earlier AS baseline, volume / baseline AS spike_ratio
FROM volumes
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND baseline > 0 AND volume > 3 * baseline
"""

PRICE_GAPS = f"""
WITH {DAILY_VALUES},
steps AS (
    SELECT ticker, date AS last_priced,
        lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_priced
    FROM closes)
SELECT ticker, last_priced, next_priced, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT date FROM closes) ON date > last_priced AND date < next_priced
GROUP BY 1, 2, 3
"""

TOP_DAILY_MOVERS = f"""
WITH {DAILY_VALUES},
names AS (
    SELECT primary_ticker AS ticker, min(company_name) AS company_name
    FROM company_metadata GROUP BY 1)
SELECT date, if(ratio > 1, 'gainer', 'loser') AS side,
    if(ratio > 1,
        row_number() OVER (PARTITION BY date ORDER BY ratio DESC, ticker),
        row_number() OVER (PARTITION BY date ORDER BY ratio, ticker)) AS place,
    ticker, company_name, ratio AS daily_return
FROM ratios JOIN names USING (ticker) WHERE ratio != 1 QUALIFY place <= 5
"""

EXCHANGE_RETURN_INDEX = f"""
WITH {DAILY_VALUES},
members AS (
    SELECT DISTINCT primary_ticker AS ticker, primary_exchange_code
    FROM company_metadata WHERE primary_exchange_code IS NOT NULL)
SELECT primary_exchange_code, date, count(*) AS member_count, avg(ratio) AS mean_ratio,
    100 * product(avg(ratio)) OVER (PARTITION BY primary_exchange_code ORDER BY date) AS index_level
FROM ratios JOIN members USING (ticker) GROUP BY 1, 2
"""

MARKET_BETA = f"""
WITH {DAILY_VALUES},
paired AS (SELECT *, avg(ratio) OVER (PARTITION BY date) AS market FROM ratios)
SELECT ticker, count(*) AS ratio_days,
    if(count(DISTINCT market) > 1, regr_slope(ratio, market), NULL) AS beta,
    if(count(DISTINCT market) > 1, regr_intercept(ratio, market), NULL) AS intercept,
    if(count(DISTINCT market) > 1 AND count(DISTINCT ratio) > 1, corr(ratio, market) ^ 2, NULL)
        AS r_squared
FROM paired GROUP BY ticker HAVING count(*) >= 20
"""

PRICE_CORRECTIONS_UPSERT = """
SELECT ticker, date, variable_name, last(value ORDER BY received_at, value) AS value,
    max(received_at) AS received_at,
    CASE WHEN max(received_at)::DATE <= date THEN 'kept'
        WHEN min(received_at)::DATE > date THEN 'inserted' ELSE 'updated' END AS action
FROM stock_price_timeseries
WHERE ticker IS NOT NULL AND date IS NOT NULL AND variable_name IS NOT NULL AND isfinite(value)
GROUP BY 1, 2, 3
"""

# Exact reference values for the approximate and clustering reports.

DAILY_RATIOS = f"WITH {DAILY_VALUES} SELECT * FROM ratios"

SORTED_RATIOS_BY_MONTH = f"""
WITH {DAILY_VALUES}
SELECT date_trunc('month', date)::DATE, list(ratio ORDER BY ratio) FROM ratios GROUP BY 1
"""

TICKER_BEHAVIOUR = f"""
WITH {DAILY_VALUES},
moves AS (
    SELECT ticker, avg(abs(ratio - 1)) AS mean_move FROM closes GROUP BY 1 HAVING count(*) > 20),
trading AS (SELECT ticker, avg(ln(1 + volume)) AS mean_log_volume FROM volumes GROUP BY 1)
SELECT * FROM moves JOIN trading USING (ticker)
"""
