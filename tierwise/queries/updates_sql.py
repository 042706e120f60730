"""DuckDB reference SQL for the final results of the merge and streaming update queries."""

from tierwise.queries.cleaning_sql import ENRICH_PORTFOLIO
from tierwise.queries.common_sql import (
    AGE_BAND,
    ARRAY_COLUMNS_SQL,
    N_INVESTMENTS,
    SHEET_AND_UPDATES_CTES,
    TIER_LABELS,
    parse_amount_sql,
    tier_sql,
)
from tierwise.schema import FLAGS, SCORES, SHEET_COLUMNS

_FROZEN_TIER = """CASE WHEN wealth IS NOT NULL
    THEN coalesce((SELECT max(tier) FROM ladder WHERE threshold <= wealth), 1) END"""

_MERGED = f"""{SHEET_AND_UPDATES_CTES},
initial AS (
    SELECT * FROM sheet WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sheet_row DESC) = 1
),
merged AS (
    SELECT {", ".join(SHEET_COLUMNS)}, 'sheet' AS origin, NULL::BIGINT AS update_id
    FROM initial ANTI JOIN latest USING (customer_id)
    UNION ALL
    SELECT {", ".join(SHEET_COLUMNS)},
           if(customer_id IN (SELECT customer_id FROM initial), 'updated', 'inserted'), update_id
    FROM latest
)"""

MERGE_PORTFOLIO_UPDATES = f"""{_MERGED}
SELECT customer_id, tenure, age, wealth, income, income_level, spend_text, {ARRAY_COLUMNS_SQL},
       household_type, portfolio_code, origin, update_id
FROM merged WHERE tenure IS DISTINCT FROM 9999
"""


def _enrich_sql(source_sql: str) -> str:
    """Build the SQL that enriches the customers in a subquery, breaking ties by ``customer_id``."""
    sheet_sql = f"(SELECT customer_id AS sheet_row, * FROM ({source_sql}) WHERE tenure IS DISTINCT FROM 9999)"
    return ENRICH_PORTFOLIO.replace("portfolio_rows", sheet_sql)


REFRESH_PUBLISHED_PORTFOLIO = f"""
SELECT * EXCLUDE (sheet_row) FROM ({_enrich_sql(f"{_MERGED} FROM merged")})
JOIN ({_MERGED} SELECT customer_id, origin, update_id FROM merged) USING (customer_id)
"""

_STATES = f"""{_MERGED},
states AS (
    SELECT * FROM initial UNION ALL BY NAME
    SELECT * FROM updates WHERE customer_id IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, effective_at)
)"""

_IN_ORDER = (
    "WINDOW past AS (PARTITION BY customer_id ORDER BY effective_at NULLS FIRST)"
)
_CHANGES = ", ".join(
    f"if({column} IS DISTINCT FROM lag({column}) OVER past, '{column}', NULL)"
    for column in sorted(SHEET_COLUMNS)
)

CUSTOMER_HISTORY = f"""{_STATES},
compared AS (
    SELECT *, if(row_number() OVER past > 1, concat_ws(',', {_CHANGES}), NULL) AS changed_columns
    FROM states {_IN_ORDER}
)
SELECT customer_id, row_number() OVER past AS version, update_id, effective_at AS valid_from,
       lead(effective_at) OVER past AS valid_to, tenure IS DISTINCT FROM 9999 AS is_customer,
       wealth, changed_columns
FROM compared WHERE changed_columns IS DISTINCT FROM '' {_IN_ORDER}
"""

_MONTH_END = "last_day(make_timestamp(epoch_us(effective_at)))"

MONTH_END_PORTFOLIO_TREND = f"""{_STATES},
standing AS (
    SELECT *
    FROM (SELECT DISTINCT {_MONTH_END} AS month_end FROM states WHERE update_id IS NOT NULL)
    JOIN states ON coalesce({_MONTH_END} <= month_end, true)
    QUALIFY row_number() OVER (
        PARTITION BY month_end, customer_id ORDER BY effective_at DESC NULLS LAST) = 1
),
placed AS (
    SELECT * REPLACE (
        coalesce(nullif(age, 0), median(nullif(age, 0)) OVER (PARTITION BY month_end)) AS age
    ), {tier_sql("wealth", 5, tie="customer_id", within="PARTITION BY month_end")} AS tier
    FROM standing WHERE tenure IS DISTINCT FROM 9999
),
rungs AS (
    SELECT month_end, tier, lead(min(wealth)) OVER (PARTITION BY month_end ORDER BY tier) AS above
    FROM placed WHERE tier IS NOT NULL GROUP BY month_end, tier
)
SELECT month_end, coalesce({AGE_BAND}, 'Unbanded') AS age_band,
       coalesce({TIER_LABELS}[tier], 'Untiered') AS tier_label, count(*) AS customers,
       count(*) FILTER ({N_INVESTMENTS} > 0) AS investors, coalesce(sum(wealth), 0) AS total_wealth,
       coalesce(sum(above - wealth), 0) AS total_gap, avg(tenure) AS mean_tenure
FROM placed LEFT JOIN rungs USING (month_end, tier) GROUP BY ALL
"""

TIER_MIGRATION = f"""{_MERGED},
earlier AS (
    SELECT customer_id, wealth, {tier_sql("wealth", 5, tie="customer_id")} AS tier
    FROM initial WHERE tenure IS DISTINCT FROM 9999
),
later AS (
    SELECT customer_id, wealth, {tier_sql("wealth", 5, tie="customer_id")} AS tier
    FROM merged WHERE tenure IS DISTINCT FROM 9999
)
SELECT coalesce(earlier.tier, 0) AS tier_before, coalesce(later.tier, 0) AS tier_after,
       count(*) AS customers,
       sum(coalesce(later.wealth, 0) - coalesce(earlier.wealth, 0)) AS wealth_change
FROM merged LEFT JOIN earlier USING (customer_id) LEFT JOIN later USING (customer_id) GROUP BY ALL
"""

STREAM_ENRICH_UPDATES = f"""{SHEET_AND_UPDATES_CTES},
cleaned AS (
    SELECT * REPLACE (
        coalesce(nullif(age, 0), (SELECT median(nullif(age, 0)) FROM kept)) AS age,
        coalesce(income, (SELECT median(income) FROM kept)) AS income
    ), {_FROZEN_TIER} AS tier
    FROM updates WHERE tenure IS DISTINCT FROM 9999
)
SELECT update_id, customer_id, age, income, coalesce({parse_amount_sql("spend_text")}, 0) AS spend,
       {N_INVESTMENTS} AS n_investments, {AGE_BAND} AS age_band, tier,
       next_threshold - wealth AS gap
FROM cleaned LEFT JOIN ladder USING (tier)
"""

STREAM_LATEST_CUSTOMER_STATE = f"""{SHEET_AND_UPDATES_CTES}
SELECT customer_id, update_id, effective_at, tenure IS DISTINCT FROM 9999 AS is_customer, wealth,
       {N_INVESTMENTS} AS n_investments, n_updates
FROM latest
"""

STREAM_PRODUCT_PENETRATION = f"""{SHEET_AND_UPDATES_CTES}
SELECT *, holders / greatest(customers, 1) AS share FROM (
    SELECT unnest({list(FLAGS)}) AS product,
           unnest([{", ".join(f"count(*) FILTER ({flag} = 1)" for flag in FLAGS)}]) AS holders,
           count(*) AS customers
    FROM latest WHERE tenure IS DISTINCT FROM 9999
)
"""

STREAM_DAILY_QUALITY = f"""{SHEET_AND_UPDATES_CTES}
SELECT make_timestamp(epoch_us(effective_at))::DATE AS change_day, count(*) AS n_updates,
       count(*) FILTER (epoch_us(sent_at) - epoch_us(changed_at) > 86400000000) AS n_late,
       count(*) FILTER (customer_id IS NULL) AS n_no_id,
       count(*) FILTER (tenure = 9999) AS n_sentinel,
       count(*) FILTER (age = 0) AS n_zero_age,
       count(*) FILTER (income IS NULL) AS n_no_income,
       count(*) FILTER ({" AND ".join(f"{score} IS NULL" for score in SCORES)}) AS n_no_scores
FROM updates GROUP BY change_day
"""

STREAM_TIER_CROSSINGS = f"""{SHEET_AND_UPDATES_CTES},
steps AS (
    SELECT *, {_FROZEN_TIER} AS to_tier FROM updates
    WHERE customer_id IS NOT NULL AND tenure IS DISTINCT FROM 9999 AND wealth IS NOT NULL
)
SELECT update_id, customer_id, effective_at,
       lag(to_tier) OVER (PARTITION BY customer_id ORDER BY effective_at, update_id) AS from_tier,
       to_tier, wealth
FROM steps QUALIFY from_tier != to_tier
"""
