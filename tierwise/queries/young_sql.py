"""DuckDB reference SQL for the young cohort queries."""

from tierwise.queries.common_sql import SHEET_CTES, unpivot_sql
from tierwise.schema import EVERYDAY_PRODUCTS, INVESTMENTS, SCORES

YOUNG_INVESTMENT_SHARE = f"""{SHEET_CTES}
SELECT has_investment, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS young_rows,
       round_even(row_count / young_rows * 1000, 0) / 1000 AS share
FROM young GROUP BY has_investment
"""

YOUNG_INVESTMENT_HISTOGRAM = f"""{SHEET_CTES},
binned AS (
    SELECT has_investment, min(n_investments) OVER () AS lo,
           ceil((max(n_investments) OVER () - lo + 1) / 25)::BIGINT AS width,
           lo + (n_investments - lo) // width * width AS bin_from
    FROM young
)
SELECT has_investment, bin_from, bin_from + width - 1 AS bin_to, count(*) AS row_count
FROM binned GROUP BY ALL
"""

_GATEWAYS = " UNION ALL ".join(
    f"""SELECT '{flag}' AS product, count(*) AS investors, count(*) FILTER ({flag} = 1) AS holders,
               count(*) FILTER ({flag} = 1 AND {
        " AND ".join(f"coalesce({other}, 0) = 0" for other in INVESTMENTS if other != flag)
    }) AS sole_holders
        FROM young WHERE has_investment = 1"""
    for flag in INVESTMENTS
)
YOUNG_GATEWAY_PRODUCTS = f"""{SHEET_CTES}
SELECT *, holders / greatest(investors, 1) AS share,
       (row_number() OVER (ORDER BY holders DESC, product))::INTEGER AS place
FROM ({_GATEWAYS})
"""

_HELD = ", ".join(
    f"CASE WHEN {flag} > 0 THEN '{flag}' END" for flag in (*INVESTMENTS, "sav_basic")
)
YOUNG_INVESTMENT_MIXES = f"""{SHEET_CTES},
investors AS (
    SELECT list_sort(list_distinct([{_HELD}])) AS names, wealth FROM young WHERE has_investment = 1
)
SELECT array_to_string(names, ',') AS mix, len(names)::INTEGER AS n_products, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM investors) AS share, median(wealth) AS median_wealth
FROM investors GROUP BY names
"""

YOUNG_COHORT_EXTRACT = f"""{SHEET_CTES}
SELECT sheet_row, customer_id, age, n_investments, has_investment, {", ".join(EVERYDAY_PRODUCTS)}
FROM young
"""

_TRAITS = ("age", "tenure", "wealth", "income", "payroll_amount", *SCORES)
YOUNG_INVESTOR_FEATURE_AUC = f"""{SHEET_CTES},
counts AS (
    SELECT name, value, sum(has_investment) AS yes, sum(1 - has_investment) AS others
    FROM {unpivot_sql("young", _TRAITS, keep="has_investment")} WHERE value IS NOT NULL GROUP BY ALL
),
beaten AS (
    SELECT *, sum(others) OVER (PARTITION BY name ORDER BY value) - others / 2 AS below FROM counts
)
SELECT name AS feature, coalesce(sum(yes), 0)::BIGINT AS investors,
       coalesce(sum(others), 0)::BIGINT AS non_investors,
       sum(yes * below) / nullif(investors * non_investors, 0) AS auc
FROM (SELECT unnest({list(_TRAITS)}) AS name) LEFT JOIN beaten USING (name) GROUP BY name
"""
