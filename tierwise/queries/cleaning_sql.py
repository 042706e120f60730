"""DuckDB reference SQL for the cleaning queries."""

from tierwise.queries.common_sql import (
    ARRAY_COLUMNS_SQL,
    SHEET_CTES,
    parse_amount_sql,
    unpivot_sql,
    strip_currency_sql,
)
from tierwise.schema import FLAGS, HOUSEHOLD, SCORES, SHEET_COLUMNS

_FILLED_FIRST = (*SCORES, "phase")
_FILLS = ", ".join(
    f"coalesce({c}, (SELECT median({c}) FROM sheet)) AS {c}" for c in _FILLED_FIRST
)
_DERIVED = (
    "n_investments",
    "has_investment",
    "age_band",
    "tier_label",
    "next_tier_label",
    "next_threshold",
    "gap",
)
_FINAL = (*(column.removesuffix("_text") for column in SHEET_COLUMNS), *_DERIVED)
_LEADING = "sheet_row, customer_id, tenure, age, wealth, income, income_level"
_TRAILING = f"{ARRAY_COLUMNS_SQL}, household_type, portfolio_code"

_ENRICHED = f"""{SHEET_CTES},
enriched AS (
    SELECT * REPLACE ({_FILLS}, coalesce(income, (SELECT median(income) FROM kept)) AS income),
           coalesce({parse_amount_sql("spend_text")}, 0) AS spend
    FROM tiered
)"""

CLEAN_PORTFOLIO = f"{_ENRICHED} SELECT {_LEADING}, spend, {_TRAILING} FROM enriched"

ENRICH_PORTFOLIO = f"""{_ENRICHED}
SELECT {_LEADING}, spend, {_TRAILING}, {", ".join(_DERIVED)} FROM enriched
"""

REMAINING_NULLS = f"""{_ENRICHED}
SELECT * FROM (
    SELECT unnest({list(_FINAL)}) AS column_name,
           unnest([{", ".join(f"count(*) - count({column})" for column in _FINAL)}]) AS null_count,
           count(*) AS final_rows, 81 AS final_columns
    FROM enriched
) WHERE null_count > 0
"""

SENTINEL_ROWS = f"{SHEET_CTES} SELECT {_LEADING}, spend_text, {_TRAILING} FROM sheet WHERE tenure = 9999"

_STAGES = {"loaded": "sheet", "removed": "sheet WHERE tenure = 9999", "kept": "kept"}
CLEANING_CONTROL_TOTALS = SHEET_CTES + " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, count(customer_id) AS ids_present,
           count(DISTINCT customer_id) AS ids_distinct, avg(tenure) AS mean_tenure,
           min(tenure) AS min_tenure, coalesce(sum(wealth), 0) AS total_wealth
    FROM {source}""" for stage, source in _STAGES.items())

REPEATED_CUSTOMER_IDS = f"""{SHEET_CTES},
contents AS (SELECT DISTINCT * EXCLUDE (sheet_row) FROM sheet)
SELECT customer_id, count(*) AS row_count,
       (SELECT count(*) FROM contents WHERE contents.customer_id = sheet.customer_id) AS versions,
       min(sheet_row) AS first_row, max(sheet_row) AS last_row,
       min(wealth) AS min_wealth, max(wealth) AS max_wealth
FROM sheet WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""

VALIDATE_PORTFOLIO_ROWS = f"""{SHEET_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sheet_row) AS nth FROM sheet
)
SELECT * FROM (
    SELECT sheet_row, unnest([
        CASE WHEN customer_id IS NULL THEN 'no_id' WHEN nth > 1 THEN 'repeated_id' END,
        CASE WHEN tenure = 9999 THEN 'not_customer' END,
        CASE WHEN age < 0 OR age > 120 THEN 'bad_age' END,
        CASE WHEN wealth IS NULL THEN 'no_wealth' END,
        CASE WHEN {" OR ".join(f"{flag} NOT IN (0, 1)" for flag in FLAGS)} THEN 'bad_flag' END
    ]) AS fault, customer_id
    FROM numbered
) WHERE fault IS NOT NULL
"""

DORMANT_CUSTOMERS = f"""{SHEET_CTES}
SELECT sheet_row, customer_id,
       {" AND ".join(f"coalesce({flag}, 0) = 0" for flag in FLAGS)} AS no_products,
       coalesce(wealth = 0, false) AS no_funds, coalesce(outflows = 0, false) AS no_outflows,
       no_products::INTEGER + no_funds::INTEGER + no_outflows::INTEGER AS n_signs,
       coalesce(age = 0, false) AS child_account
FROM kept WHERE n_signs > 0
"""

PARSE_SPEND = f"""
SELECT sheet_row,
       CASE WHEN coalesce({strip_currency_sql("spend_text")}, '') IN ('', 'nan') THEN 'missing'
            WHEN {strip_currency_sql("spend_text")} = '-' THEN 'dash'
            WHEN {parse_amount_sql("spend_text")} IS NOT NULL THEN 'number'
            ELSE 'unparsed' END AS status,
       coalesce({parse_amount_sql("spend_text")}, 0) AS spend,
       coalesce({parse_amount_sql("regexp_replace(spend_text, '[eE][uU][rR][oO]', '', 'g')")}, 0)
           AS spend_lenient
FROM portfolio_rows
"""

IMPUTATION_IMPACT = f"""{SHEET_CTES},
stated AS (SELECT * REPLACE (nullif(age, 0) AS age) FROM kept),
fills AS (
    SELECT name, median(value) AS fill_value FROM (
        {unpivot_sql("sheet", _FILLED_FIRST)} UNION ALL {unpivot_sql("stated", ("income", "age"))}
    ) GROUP BY name
)
SELECT name AS column_name, fill_value, count(sheet_row) - count(value) AS missing_rows,
       avg(value) AS mean_before, stddev_samp(value) AS std_before,
       avg(coalesce(value, fill_value)) FILTER (sheet_row IS NOT NULL) AS mean_after,
       stddev_samp(coalesce(value, fill_value)) AS std_after
FROM (SELECT unnest({[*_FILLED_FIRST, "income", "age"]}) AS name)
LEFT JOIN fills USING (name)
LEFT JOIN {unpivot_sql("stated", (*_FILLED_FIRST, "income", "age"))} USING (name)
GROUP BY name, fill_value
"""

IMPUTE_INCOME_BY_LEVEL = f"""{SHEET_CTES},
levels AS (SELECT *, median(income) OVER (PARTITION BY income_level) AS of_level FROM kept)
SELECT sheet_row, income_level,
       coalesce(levels.income, of_level, (SELECT median(income) FROM kept)) AS income,
       (levels.income IS NULL)::INTEGER AS income_missing,
       CASE WHEN levels.income IS NOT NULL THEN 'given'
            WHEN of_level IS NOT NULL THEN 'level' ELSE 'overall' END AS fill_source
FROM levels
"""

HOUSEHOLD_UNKNOWN_CATEGORY = f"""{SHEET_CTES}
SELECT sheet_row, {", ".join(f"coalesce(kept.{c}::VARCHAR, 'unknown') AS {c}" for c in HOUSEHOLD)},
       {" AND ".join(f"kept.{column} IS NULL" for column in HOUSEHOLD)} AS household_missing
FROM kept
"""
