"""DuckDB SQL implementations of the filing reports."""

from tallyhouse.plans.prices.sql import DAILY_VALUES


def normalise_json(json_expr: str) -> str:
    """Build SQL that returns compact JSON with sorted keys, or NULL for invalid JSON.

    DuckDB also accepts trailing commas, NaN and infinity, so those are rejected first.
    """
    masked_json = rf"""regexp_replace({json_expr}, '(?s)"([^"\\]|\\.)*"', '0', 'g')"""
    is_strict_json = rf"NOT regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf')"
    return f"json_normalize(CASE WHEN json_valid({json_expr}) AND {is_strict_json} THEN {json_expr} END)::VARCHAR"


def normalise_name(name_expr: str) -> str:
    """Build SQL that reduces a name to lowercase ASCII letters and digits."""
    return f"lower(regexp_replace({name_expr}, '[^A-Za-z0-9]', '', 'g'))"


def _extract_string(column: str) -> str:
    return f"json_extract_string(document, '$.{column.upper()}')"


def _extract_string_columns(*columns: str) -> str:
    return ", ".join(f'{_extract_string(column)} AS "{column}"' for column in columns)


def _extract_and_cast(column: str, pattern: str, dtype: str) -> str:
    return f"try_cast(regexp_extract({_extract_string(column)}, '^{pattern}$', 1) AS {dtype}) AS {column}"


_INTEGER_PATTERN = r"([+-]?\d+)"
_DATE_PATTERN = r"(\d{4}-\d\d-\d\d)"
_TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"
_NUMBER_PATTERN = r"^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$"

ENTRIES = f"""
entries AS (
    SELECT doc_id, received_at, v, document, {_extract_string_columns("cik", "company_name")},
        {_extract_and_cast("ein", _INTEGER_PATTERN, "BIGINT")}, {_extract_string_columns("adsh")},
        {_extract_and_cast("timestamp_accepted", f"({_DATE_PATTERN}(?:$|{_TIME_PATTERN})){_TIMEZONE_PATTERN}", "TIMESTAMP")},
        {_extract_and_cast("filed_date", _DATE_PATTERN, "DATE")},
        {_extract_string_columns("form_type", "fiscal_period", "fiscal_year")}
    FROM (SELECT *, {normalise_json("v")} AS document FROM sec_filings_index))
"""

FACTS = f"""
typed_facts AS (
    SELECT doc_id, received_at, v, document,
        {_extract_string_columns("variable", "cik", "adsh", "measure_description", "tag", "tag_version")},
        {_extract_string_columns("unit_of_measure", "value")}, {_extract_and_cast("report", _INTEGER_PATTERN, "BIGINT")},
        {_extract_string_columns("statement")}, {_extract_and_cast("period_start_date", _DATE_PATTERN, "DATE")},
        {_extract_and_cast("period_end_date", _DATE_PATTERN, "DATE")}, {_extract_and_cast("covered_qtrs", _INTEGER_PATTERN, "BIGINT")},
        {normalise_json(_extract_string("metadata"))} AS metadata
    FROM (SELECT *, {normalise_json("v")} AS document FROM sec_filings_attributes)),
facts AS (
    SELECT *, try_cast(regexp_extract(value, '{_NUMBER_PATTERN}', 1) AS DOUBLE) AS number,
        if(isfinite(number), number, NULL) AS amount,
        trim(json_extract_string(metadata, '$.ProductOrService'), ' ') AS product
    FROM typed_facts)
"""

FILED_FACTS = f"""
{ENTRIES}, {FACTS},
filed AS (
    SELECT facts.*, company_name, form_type, filed_date FROM facts JOIN entries USING (cik, adsh)),
net_sales AS (
    SELECT * FROM filed
    WHERE form_type IN ('10-K', '10-Q') AND lower(measure_description) = 'net sales'
      AND covered_qtrs IN (1, 4) AND amount > 0
      AND coalesce(json_keys(metadata) = ['ProductOrService'], true))
"""

SEGMENT_FIGURES = f"""
{FILED_FACTS},
figures AS (
    SELECT DISTINCT ON (
        cik, company_name, measure_description, period_start_date, period_end_date, covered_qtrs,
        product) *
    FROM net_sales ORDER BY filed_date DESC, adsh DESC, amount DESC, form_type DESC),
quarters AS (
    SELECT *, if(covered_qtrs = 1, amount, amount - sum(amount) OVER earlier) AS quarterly_value
    FROM figures
    WINDOW earlier AS (
        PARTITION BY cik, measure_description, product, year(period_end_date)
        ORDER BY period_end_date, covered_qtrs DESC, period_start_date, company_name
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
"""

SALES = f"""
{FILED_FACTS},
sales AS (
    SELECT cik, product, covered_qtrs, period_end_date,
        first(amount ORDER BY filed_date DESC, adsh DESC, amount DESC) AS value
    FROM net_sales WHERE period_end_date IS NOT NULL GROUP BY 1, 2, 3, 4),
month_ends AS (
    SELECT * FROM sales
    QUALIFY period_end_date = max(period_end_date) OVER (
        PARTITION BY cik, product, covered_qtrs, date_trunc('month', period_end_date)))
"""

_FIGURE_KEY = (
    "cik, measure_description, unit_of_measure, period_end_date, covered_qtrs, metadata"
)
_IS_VALID_NUMERIC_FACT = """amount IS NOT NULL AND filed_date IS NOT NULL
    AND measure_description IS NOT NULL AND period_end_date IS NOT NULL"""

FILINGS_INDEX_VIEW = (
    f"WITH {ENTRIES} SELECT * EXCLUDE (received_at, v, document) FROM entries"
)

FILINGS_ATTRIBUTES_VIEW = f"""
WITH {FACTS} SELECT * EXCLUDE (received_at, v, document) FROM typed_facts
"""

LATEST_SEGMENT_FACTS = f"""
WITH {SEGMENT_FIGURES}
SELECT cik, company_name, adsh, form_type, measure_description, amount AS value, period_start_date,
    period_end_date, covered_qtrs, product
FROM figures
"""

QUARTERLY_SEGMENT_REVENUE = f"""
WITH {SEGMENT_FIGURES}
SELECT cik, company_name, measure_description, product, period_start_date, period_end_date,
    covered_qtrs, quarterly_value
FROM quarters
"""

COMPANY_SEGMENT_REVENUE = f"""
WITH {SEGMENT_FIGURES}
SELECT company_name, measure_description, product, period_end_date, quarterly_value
FROM quarters WHERE cik = '0050000000' ORDER BY product, period_end_date
"""

FISCAL_FOURTH_QUARTER = f"""
WITH {SALES}
SELECT y.cik, y.product, y.period_end_date, y.value AS annual_value,
    count(q.value) AS quarters_found,
    if(count(q.value) = 3, y.value - sum(q.value), NULL) AS fourth_quarter_value,
    max(r.value) AS reported_value
FROM sales y
LEFT JOIN month_ends q ON q.covered_qtrs = 1
    AND q.cik = y.cik AND q.product IS NOT DISTINCT FROM y.product
    AND datediff('month', q.period_end_date, y.period_end_date) IN (3, 6, 9)
LEFT JOIN sales r ON r.covered_qtrs = 1 AND r.period_end_date = y.period_end_date
    AND r.cik = y.cik AND r.product IS NOT DISTINCT FROM y.product
WHERE y.covered_qtrs = 4 GROUP BY 1, 2, 3, 4
"""

SEGMENT_GROWTH = f"""
WITH {SALES}
SELECT s.*, p.value AS prior_value, s.value / p.value AS growth_ratio
FROM sales s LEFT JOIN month_ends p
    ON p.cik = s.cik AND p.product IS NOT DISTINCT FROM s.product
    AND p.covered_qtrs = s.covered_qtrs
    AND datediff('month', p.period_end_date, s.period_end_date) = 12
"""

SEGMENT_MIX_RECONCILIATION = f"""
WITH {SALES},
totals AS (
    SELECT cik, covered_qtrs, period_end_date, value AS reported_total
    FROM sales WHERE product IS NULL)
SELECT cik, covered_qtrs, period_end_date, product, value, value / sum(value) OVER period AS share,
    row_number() OVER (period ORDER BY value DESC, product) AS sales_rank, reported_total,
    sum(value) OVER period / reported_total AS coverage_ratio
FROM sales LEFT JOIN totals USING (cik, covered_qtrs, period_end_date) WHERE product IS NOT NULL
WINDOW period AS (PARTITION BY cik, covered_qtrs, period_end_date)
"""

FACTS_AS_KNOWN_ON = f"""
WITH {FILED_FACTS}
SELECT DISTINCT ON ({_FIGURE_KEY}) {_FIGURE_KEY}, amount AS value, adsh, filed_date
FROM filed WHERE {_IS_VALID_NUMERIC_FACT} AND filed_date <= DATE '2024-06-30'
ORDER BY filed_date DESC, adsh DESC, amount DESC
"""

FACT_RESTATEMENTS = f"""
WITH {FILED_FACTS},
versions AS (
    SELECT {_FIGURE_KEY}, adsh, max(amount) AS amount, max(filed_date) AS filed_date
    FROM filed WHERE {_IS_VALID_NUMERIC_FACT} GROUP BY {_FIGURE_KEY}, adsh),
histories AS (
    SELECT {_FIGURE_KEY}, list(amount ORDER BY filed_date, adsh) AS amounts,
        min(filed_date) AS first_filed, max(filed_date) AS last_filed
    FROM versions GROUP BY {_FIGURE_KEY} HAVING min(amount) < max(amount))
SELECT {_FIGURE_KEY}, len(amounts) AS version_count,
    len([i FOR i IN range(1, len(amounts)) IF amounts[i] != amounts[i + 1]]) AS change_count,
    amounts[1] AS "first_value", first_filed, amounts[-1] AS "last_value", last_filed,
    amounts[-1] / nullif(amounts[1], 0) AS value_ratio
FROM histories
"""

INCOME_STATEMENT_WIDE = f"""
WITH {FILED_FACTS},
lines AS (
    SELECT cik, period_end_date, covered_qtrs, unit_of_measure, lower(measure_description) AS line,
        first(amount ORDER BY filed_date DESC, adsh DESC, amount DESC) AS figure
    FROM filed
    WHERE form_type IN ('10-K', '10-Q') AND metadata IS NULL AND covered_qtrs IN (1, 4)
      AND period_end_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5),
wide AS (
    SELECT cik, period_end_date, covered_qtrs, unit_of_measure,
        max(figure) FILTER (line = 'net sales') AS net_sales,
        max(figure) FILTER (line = 'cost of sales') AS cost_of_sales,
        max(figure) FILTER (line = 'net income') AS net_income
    FROM lines WHERE line IN ('net sales', 'cost of sales', 'net income') GROUP BY 1, 2, 3, 4)
SELECT *, (net_sales - cost_of_sales) / nullif(net_sales, 0) AS gross_margin,
    net_income / nullif(net_sales, 0) AS net_margin
FROM wide
"""

FILING_JOIN_RECONCILIATION = f"""
WITH {ENTRIES}, {FACTS},
e AS (
    SELECT cik, adsh, count(*) AS n, count(DISTINCT filed_date) AS days FROM entries GROUP BY 1, 2),
f AS (SELECT cik, adsh, count(*) AS n FROM facts GROUP BY 1, 2)
SELECT coalesce(e.cik, f.cik) AS cik, coalesce(e.adsh, f.adsh) AS adsh,
    coalesce(e.n, 0) AS entry_count, coalesce(f.n, 0) AS fact_count,
    coalesce(days, 0) AS filed_dates,
    CASE WHEN coalesce(e.cik || e.adsh, f.cik || f.adsh) IS NULL THEN 'null_key'
        WHEN e.n IS NULL THEN 'no_entry' WHEN f.n IS NULL THEN 'no_facts'
        WHEN e.n > 1 THEN 'repeated_entry' ELSE 'matched' END AS status
FROM e FULL JOIN f ON e.cik IS NOT DISTINCT FROM f.cik AND e.adsh IS NOT DISTINCT FROM f.adsh
"""

FILER_NAME_HISTORY = f"""
WITH {ENTRIES},
filings AS (
    SELECT DISTINCT ON (cik, adsh) * FROM entries
    WHERE cik || adsh || company_name IS NOT NULL AND filed_date IS NOT NULL ORDER BY doc_id DESC),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY cik ORDER BY filed_date, adsh) AS place,
        row_number() OVER (PARTITION BY cik, company_name ORDER BY filed_date, adsh) AS under_name
    FROM filings),
runs AS (
    SELECT cik, company_name, min(place) AS opening, min(filed_date) AS valid_from,
        count(*) AS filing_count
    FROM islands GROUP BY cik, company_name, place - under_name)
SELECT cik, row_number() OVER filer AS version, company_name, valid_from,
    lead(valid_from) OVER filer AS valid_to, filing_count
FROM runs WINDOW filer AS (PARTITION BY cik ORDER BY opening)
"""

FILING_PRICE_REACTION = f"""
WITH {ENTRIES}, {DAILY_VALUES},
filings AS (
    SELECT DISTINCT ON (cik, adsh) *, {normalise_name("company_name")} AS name FROM entries
    WHERE form_type IN ('10-K', '10-Q') AND cik || adsh IS NOT NULL AND filed_date IS NOT NULL
    ORDER BY doc_id DESC),
tickers AS (
    SELECT DISTINCT {normalise_name("company_name")} AS name, primary_ticker FROM company_metadata)
SELECT cik, adsh, primary_ticker, form_type, filed_date, b.date AS date_before,
    b.close AS close_before, a.date AS date_after, a.close AS close_after,
    a.close / b.close AS price_ratio
FROM filings JOIN tickers USING (name)
ASOF JOIN closes b ON primary_ticker = b.ticker AND filed_date > b.date
ASOF JOIN closes a ON primary_ticker = a.ticker AND filed_date < a.date
WHERE name != '' AND filed_date - b.date <= 7 AND a.date - filed_date <= 7
"""

DOCUMENTS = f"""
{ENTRIES}, {FACTS},
sourced AS (
    SELECT 'index' AS source, * FROM entries
    UNION ALL BY NAME SELECT 'attributes' AS source, * FROM facts)
"""

DOCUMENT_KEY_PROFILE = f"""
WITH {DOCUMENTS},
keyed AS (
    SELECT source, received_at, document,
        unnest(if(json_type(document) = 'OBJECT', json_keys(document), [NULL])) AS field_name
    FROM sourced),
totals AS (SELECT source, count(*) AS total FROM sourced GROUP BY 1)
SELECT source, field_name,
    CASE coalesce(json_type(document, '$."' || field_name || '"'), '')
        WHEN '' THEN 'not_object' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE 'number' END AS json_type,
    count(*) AS document_count, count(*) / max(total) AS share, min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM keyed JOIN totals USING (source) GROUP BY 1, 2, 3
"""

_CHECKED_COLUMNS = {
    "index": ("ein", "timestamp_accepted", "filed_date"),
    "attributes": (
        "report",
        "period_start_date",
        "period_end_date",
        "covered_qtrs",
        "metadata",
    ),
}

VIEW_CAST_FAILURES = f"""
WITH {DOCUMENTS}
SELECT source, doc_id, 'v' AS column_name, v AS raw_text
FROM sourced WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
""" + "".join(
    f"""UNION ALL SELECT source, doc_id, '{column}', {_extract_string(column)} FROM sourced
    WHERE source = '{source}' AND {column} IS NULL AND {_extract_string(column)} IS NOT NULL
    """
    for source, columns in _CHECKED_COLUMNS.items()
    for column in columns
)

FACT_DIMENSION_PROFILE = f"""
WITH {FACTS}
SELECT CASE WHEN metadata IS NULL THEN 'none' WHEN json_type(metadata) = 'OBJECT' THEN 'object'
        ELSE 'other' END AS kind,
    CASE WHEN json_type(metadata) = 'OBJECT'
        THEN coalesce(array_to_string(list_sort(json_keys(metadata)), ','), '')
        END AS dimension_keys,
    count(*) AS fact_count, count(DISTINCT cik) AS filer_count,
    count(DISTINCT lower(measure_description)) AS measure_count
FROM facts GROUP BY 1, 2
"""

_ANY_DATE_PATTERN = r"(\d{4}-\d\d-\d\d|\d\d-[A-Za-z]{3}-\d{4}|\d\d/\d\d/\d{4})"
_ANY_TIMESTAMP_PATTERN = (
    f"^{_ANY_DATE_PATTERN}(?:({_TIME_PATTERN}){_TIMEZONE_PATTERN})?$"
)
_DATE_FORMATS = "['%Y-%m-%d', '%d-%b-%Y', '%m/%d/%Y']"

FILING_DATES_AUTO_DETECT = f"""
WITH {ENTRIES},
parts AS (
    SELECT doc_id, regexp_extract({_extract_string("filed_date")}, '^{_ANY_DATE_PATTERN}$') AS filed,
        regexp_extract({_extract_string("timestamp_accepted")}, '{_ANY_TIMESTAMP_PATTERN}', 1) AS accepted_day,
        regexp_extract({_extract_string("timestamp_accepted")}, '{_ANY_TIMESTAMP_PATTERN}', 2) AS accepted_time
    FROM entries)
SELECT doc_id, try_strptime(filed, {_DATE_FORMATS})::DATE AS filed_date,
    CASE WHEN filed_date IS NULL THEN NULL WHEN filed[3] = '/' THEN 'MM/dd/yyyy'
        WHEN filed[3] = '-' THEN 'dd-MMM-yyyy' ELSE 'yyyy-MM-dd' END AS date_pattern,
    try_cast(try_strptime(accepted_day, {_DATE_FORMATS})::DATE::VARCHAR || accepted_time
        AS TIMESTAMP) AS timestamp_accepted
FROM parts
"""

FREQUENT_MEASURES = f"""
WITH {FACTS}
SELECT trim(lower(measure_description), ' ') AS measure, count(*) AS approx_count
FROM facts WHERE measure != '' GROUP BY 1 QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()
"""

# Ground truth for the approximate aggregations and the models.

EXACT_TAG_USAGE = f"""
WITH {FACTS}
SELECT tag, year(period_end_date) AS period_year, count(*) AS fact_count,
    count(DISTINCT cik) AS filers, count(DISTINCT adsh) AS filings
FROM facts WHERE tag IS NOT NULL AND period_end_date IS NOT NULL
GROUP BY GROUPING SETS ((tag, period_year), (tag))
"""

HELD_OUT_SALES = f"""
WITH {SALES}
SELECT cik, product, max(period_end_date) AS period_end_date,
    list(value ORDER BY period_end_date)[-1] AS actual_value,
    list(value ORDER BY period_end_date)[-2] AS naive_value
FROM sales WHERE covered_qtrs = 1 GROUP BY 1, 2 HAVING count(*) >= 6
"""

FACTS_TO_CLASSIFY = f"""
WITH {FACTS}
SELECT doc_id, if(statement IS NULL, 'unlabelled', 'test') AS split, statement
FROM facts WHERE statement IS NULL OR ends_with(cik, '7')
"""

NESTED_PATH_VIEW = f"""
WITH {FACTS}
SELECT doc_id, cik AS filer, json_extract_string(metadata, '$.ProductOrService') AS product,
    json_extract_string(metadata, '$.Geography') AS geography,
    json_extract_string(metadata, '$.LegalEntity') AS legal_entity, {_extract_string_columns("origin")},
    try_cast(regexp_extract(json_extract_string(document, '$.ORIGIN.page'), '^{_INTEGER_PATTERN}$', 1)
        AS BIGINT) AS origin_page,
    json_extract_string(document, '$.FOOTNOTES[0]') AS first_footnote
FROM typed_facts
"""

DAILY_PRICE_EARNINGS = f"""
WITH {FILED_FACTS}, {DAILY_VALUES},
earnings AS (
    SELECT DISTINCT primary_ticker AS ticker, period_end_date, filed_date, adsh, cik, amount
    FROM filed JOIN company_metadata c
        ON nullif({normalise_name("filed.company_name")}, '') = {normalise_name("c.company_name")}
    WHERE form_type IN ('10-K', '10-Q') AND lower(measure_description) = 'earnings per share'
      AND covered_qtrs = 4 AND metadata IS NULL AND amount IS NOT NULL
      AND period_end_date IS NOT NULL)
SELECT DISTINCT ON (ticker, date) ticker, date, close, cik, period_end_date, filed_date,
    amount AS earnings_per_share, if(amount > 0, close / amount, NULL) AS price_earnings
FROM closes JOIN earnings USING (ticker) WHERE filed_date < date
ORDER BY period_end_date DESC, filed_date DESC, adsh DESC, cik DESC, amount DESC
"""
