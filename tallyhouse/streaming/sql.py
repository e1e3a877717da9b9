"""DuckDB batch reference queries that define the expected results of the streaming jobs."""

from tallyhouse.plans.account.sql import JUDGED_REQUESTS
from tallyhouse.plans.filings.sql import SEGMENT_FIGURES
from tallyhouse.plans.prices.sql import DAILY_VALUES

CURRENT_PERFORMANCE = f"""
WITH {DAILY_VALUES}
SELECT ticker, date, close AS post_market_close, ratio AS daily_return,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING)
        AS five_day_moving_avg_price
FROM closes WHERE ticker IN (SELECT primary_ticker FROM company_metadata)
"""

WEEKLY_VOLUME = f"""
WITH {DAILY_VALUES}
SELECT ticker, date_trunc('week', date)::DATE AS week_start, count(*) AS volume_days,
    sum(volume) AS total_volume, max(volume) AS peak_volume
FROM volumes GROUP BY 1, 2
"""

CURRENT_SEGMENT_FIGURES = f"""
WITH {SEGMENT_FIGURES}
SELECT cik, company_name, measure_description, period_start_date, period_end_date, covered_qtrs,
    product, filed_date, adsh, amount AS value
FROM figures
"""

HOURLY_DENIALS = f"""
WITH {JUDGED_REQUESTS}
SELECT date_trunc('hour', ts) AS hour_start, user_name, role, count(*) AS request_count,
    count(*) FILTER (reason != 'ok') AS denied_count,
    min(ts) FILTER (reason != 'ok') AS first_denied_at
FROM judged GROUP BY 1, 2, 3 HAVING denied_count > 0
"""
