"""DuckDB SQL equivalents of the lookup queries."""

from tallyhouse.plans.filings.sql import (
    ENTRIES,
    FACTS,
    FILED_FACTS,
    SALES,
    normalise_json,
)
from tallyhouse.plans.prices.sql import DAILY_VALUES

# Companies

ALL_COMPANIES = "SELECT * FROM company_metadata"

COMPANY_DIRECTORY = """
SELECT company_id AS id, company_name AS name,
    primary_exchange_code || ':' || primary_ticker AS symbol
FROM company_metadata
"""

COMPANIES_BY_EXCHANGE = """
SELECT primary_exchange_code, company_name, primary_ticker FROM company_metadata ORDER BY 1, 2, 3
"""

TRIMMED_COMPANY_NAMES = """
SELECT company_id, trim(company_name, ' ') AS name, name != company_name AS was_padded
FROM company_metadata
"""

SECURITY_STATUSES = """
SELECT lower(security_status) AS status, count(*) AS securities FROM company_metadata GROUP BY 1
"""

COMPANY_IDENTIFIERS = """
SELECT company_name,
    json_array(company_id, permid_security_id, primary_ticker)::VARCHAR AS identifiers
FROM company_metadata
"""

SINGLY_LISTED_SECURITIES = f"""
SELECT company_id, permid_security_id, primary_ticker FROM company_metadata
WHERE primary_ticker IS NOT NULL
  AND json_extract_string({normalise_json("global_tickers")}, '$[*]') = [primary_ticker]
"""

# Prices

_LATEST_FIRST_WINDOW = (
    "PARTITION BY ticker, date, variable_name ORDER BY received_at DESC, value DESC"
)
_TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY date"

SHARED_FEED = "SELECT * FROM stock_price_timeseries"

CLOSING_PRICES = (
    "SELECT * FROM stock_price_timeseries WHERE variable_name = 'Post-Market Close'"
)

COMPANY_PRICES = """
SELECT company_name, ticker, date, variable_name, value
FROM stock_price_timeseries JOIN company_metadata ON ticker = primary_ticker
"""

CURRENT_FEED_VALUES = f"""
SELECT * FROM stock_price_timeseries QUALIFY row_number() OVER ({_LATEST_FIRST_WINDOW}) = 1
"""

NUMBERED_DELIVERIES = f"""
SELECT *, row_number() OVER ({_LATEST_FIRST_WINDOW}) AS age FROM stock_price_timeseries
"""

PREVIOUS_CLOSES = f"""
WITH {DAILY_VALUES}
SELECT ticker, date, close, lag(close) OVER ({_TICKER_DATE_WINDOW}) AS previous_close FROM closes
"""

CLOSE_DIFFERENCES = f"""
WITH {DAILY_VALUES}
SELECT ticker, date, close, close - lag(close) OVER ({_TICKER_DATE_WINDOW}) AS difference FROM closes
"""

MOVING_AVERAGE_CLOSES = f"""
WITH {DAILY_VALUES}
SELECT ticker, date, close, avg(close) OVER ({_TICKER_DATE_WINDOW} ROWS 4 PRECEDING) AS moving_average
FROM closes
"""

CLOSES_ABOVE_AVERAGE = f"""
WITH {DAILY_VALUES}
SELECT ticker, date, close, avg(close) OVER (PARTITION BY ticker) AS mean_close
FROM closes QUALIFY close > 1.1 * mean_close
"""

MONTHLY_VOLUME_SHARES = f"""
WITH {DAILY_VALUES}
SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY ticker, date_trunc('month', date)), 0)
    AS share
FROM volumes
"""

# Filings

FILER_NAMES = (
    f"WITH {ENTRIES} SELECT DISTINCT cik, fiscal_year, company_name FROM entries"
)

TAX_NUMBERS = f"""
WITH {ENTRIES} SELECT DISTINCT cik, ein FROM entries WHERE cik IS NOT NULL AND ein IS NOT NULL
"""

ACCEPTANCE_TIMES = (
    f"WITH {ENTRIES} SELECT doc_id, adsh, timestamp_accepted FROM entries"
)

PERIODIC_ENTRIES = f"""
WITH {ENTRIES}
SELECT doc_id, cik, adsh, form_type, filed_date FROM entries WHERE form_type IN ('10-K', '10-Q')
"""

ENTRIES_PER_YEAR = f"""
WITH {ENTRIES}
SELECT year(filed_date) AS filed_year, form_type, count(*) AS entries FROM entries GROUP BY 1, 2
"""

FACT_PERIODS = f"""
WITH {FACTS}
SELECT doc_id, period_start_date, period_end_date, period_end_date - period_start_date + 1 AS days
FROM facts
"""

PERIOD_KINDS = f"""
WITH {FACTS}
SELECT doc_id, covered_qtrs, kind
FROM facts LEFT JOIN (VALUES (0, 'balance'), (1, 'quarter'), (4, 'year')) kinds(quarters, kind)
    ON covered_qtrs = quarters
"""

NUMERIC_VALUES = f"WITH {FACTS} SELECT doc_id, measure_description, amount FROM facts"

POSITIVE_VALUES = f"{NUMERIC_VALUES} WHERE amount > 0"

COMPANY_WIDE_FACTS = f"""
WITH {FACTS} SELECT doc_id, cik, measure_description, value FROM facts WHERE metadata IS NULL
"""

DOUBTFUL_PERIODS = f"""
WITH {FACTS}
SELECT doc_id, covered_qtrs, period_start_date, period_end_date FROM facts
WHERE covered_qtrs > 0 AND (period_start_date IS NULL OR period_start_date >= period_end_date)
"""

FACT_METADATA = f"WITH {FACTS} SELECT doc_id, metadata FROM facts"

FACT_DIMENSIONS = f"""
WITH {FACTS}
SELECT doc_id, json_extract_string(metadata, '$.ProductOrService') AS product,
    json_extract_string(metadata, '$.Geography') AS geography
FROM facts
"""

METADATA_KEYS = f"""
WITH {FACTS}
SELECT dimension, count(*) AS facts
FROM (SELECT unnest(json_keys(metadata)) AS dimension FROM facts) GROUP BY 1
"""

FILER_PRODUCTS = f"""
WITH {FACTS}
SELECT cik, product, max(period_end_date) AS last_reported
FROM facts WHERE product != '' GROUP BY 1, 2
"""

FACT_FILING_DATES = f"""
WITH {FILED_FACTS}
SELECT doc_id, cik, adsh, period_end_date, max(filed_date) AS filed_date
FROM filed GROUP BY 1, 2, 3, 4
"""

PRECEDING_YEAR_SALES = f"""
WITH {SALES}
SELECT cik, product, period_end_date, value, sum(value) OVER earlier AS preceding_sales
FROM sales WHERE covered_qtrs = 1
WINDOW earlier AS (
    PARTITION BY cik, product ORDER BY period_end_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""

# Statements

_STATEMENTS = "SELECT seq, query_id, user_name, start_time, query_text FROM job_log"

UPDATE_STATEMENTS = f"{_STATEMENTS} WHERE starts_with(query_text, 'UPDATE')"

LATEST_STATEMENTS = f"{_STATEMENTS} ORDER BY start_time DESC, seq DESC LIMIT 10"

STATEMENTS_SINCE_LAST_UPDATE = f"""
{_STATEMENTS} WHERE start_time >= (SELECT max(start_time) FROM ({UPDATE_STATEMENTS}))
"""
