"""The company reports in DuckDB SQL."""

from tallyhouse.plans.filings.sql import ENTRIES, normalise_name, normalise_json


def _as_list(column: str) -> str:
    value = normalise_json(column)
    array = f"""CASE coalesce(json_type({value}), 'NULL')
        WHEN 'NULL' THEN '[]' WHEN 'ARRAY' THEN {value} ELSE '[' || {value} || ']' END"""
    return f"json_extract_string({array}, '$[*]')"


COMPANY_LISTINGS_FLATTEN = f"""
WITH lists AS (
    SELECT *, {_as_list("global_tickers")} AS tickers, {_as_list("exchange_code")} AS exchanges,
        {_as_list("permid_quote_id")} AS quotes
    FROM company_metadata),
places AS (
    SELECT *, unnest(range(1, greatest(len(tickers), len(exchanges), len(quotes)) + 1)) AS place
    FROM lists)
SELECT company_id, permid_security_id, place AS position, tickers[place] AS ticker,
    exchanges[place] AS exchange, quotes[place] AS quote_id,
    coalesce(tickers[place] = primary_ticker, false) AS is_primary
FROM places
"""

TICKER_JOIN_COVERAGE = """
WITH c AS (SELECT primary_ticker AS ticker, count(*) AS n FROM company_metadata GROUP BY 1),
p AS (
    SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date
    FROM stock_price_timeseries GROUP BY 1)
SELECT ticker, coalesce(c.n, 0) AS company_rows, coalesce(p.n, 0) AS price_rows, first_date,
    last_date,
    CASE WHEN c.n IS NULL THEN 'no_company' WHEN p.n IS NULL THEN 'no_prices'
        WHEN c.n > 1 THEN 'duplicated' ELSE 'matched' END AS status
FROM c FULL JOIN p USING (ticker) WHERE ticker IS NOT NULL
"""

COMPANY_IDENTITY_GROUPS = f"""
WITH RECURSIVE quotes AS (
    SELECT company_id, unnest(json_extract({normalise_json("permid_quote_id")}, '$[*]')) AS element
    FROM company_metadata),
held AS (
    SELECT company_id, 'ticker' AS kind, primary_ticker AS code FROM company_metadata
    UNION SELECT company_id, 'quote', json_extract_string(element, '$')
    FROM quotes WHERE json_type(element) = 'VARCHAR'),
links AS (
    SELECT a.company_id AS a, b.company_id AS b FROM held a JOIN held b USING (kind, code)
    WHERE code != '' AND b.company_id IS NOT NULL),
reach(company_id, other) AS (
    SELECT company_id, company_id FROM company_metadata WHERE company_id IS NOT NULL
    UNION SELECT company_id, b FROM reach JOIN links ON other = a)
SELECT company_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach GROUP BY 1
"""

FILER_COMPANY_FUZZY_MATCH = f"""
WITH {ENTRIES},
names AS (
    SELECT true AS is_filer, cik AS id, {normalise_name("company_name")} AS name FROM entries
    UNION SELECT false, company_id, {normalise_name("company_name")} FROM company_metadata),
sets AS (
    SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, len(name) - 1)]) AS grams
    FROM names WHERE id IS NOT NULL AND len(name) >= 3),
tokens AS (SELECT is_filer, id, name, len(grams) AS size, unnest(grams) AS gram FROM sets),
pairs AS (
    SELECT f.id AS cik, c.id AS company_id, count(*) / (f.size + c.size - count(*)) AS score
    FROM tokens f JOIN tokens c USING (gram) WHERE f.is_filer AND NOT c.is_filer
    GROUP BY f.id, f.name, f.size, c.id, c.name, c.size)
SELECT cik, company_id, max(score) AS similarity FROM pairs WHERE score >= 0.7 GROUP BY 1, 2
"""
