"""DuckDB reference SQL for the tier queries."""

from tierwise.queries.common_sql import SHEET_CTES, tier_sql

TIER_LADDER = f"{SHEET_CTES} SELECT * FROM ladder"

UPGRADE_CANDIDATES = f"""{SHEET_CTES}
SELECT (row_number() OVER (ORDER BY gap NULLS LAST, sheet_row))::INTEGER AS place, sheet_row,
       customer_id, tier_label, wealth, next_tier_label, next_threshold, gap
FROM tiered QUALIFY place <= 10
"""

UPGRADE_CANDIDATES_PER_PORTFOLIO_CODE = f"""{SHEET_CTES}
SELECT portfolio_code,
       (row_number() OVER (PARTITION BY portfolio_code ORDER BY gap, sheet_row))::INTEGER AS place,
       sheet_row, customer_id, wealth, tier, next_threshold, gap
FROM tiered WHERE gap IS NOT NULL AND portfolio_code IS NOT NULL QUALIFY place <= 10
"""

SORTED_UPGRADE_LIST = f"""{SHEET_CTES}
SELECT sheet_row, customer_id, tier, next_threshold, gap,
       row_number() OVER (ORDER BY gap NULLS LAST, sheet_row) AS place
FROM tiered
"""

UPGRADE_REACH = f"""{SHEET_CTES}
SELECT tier, within_pct, next_threshold, count(*) AS tier_rows,
       count(*) FILTER (100 * gap <= within_pct * next_threshold) AS reachable,
       coalesce(sum(gap) FILTER (100 * gap <= within_pct * next_threshold), 0) AS total_gap
FROM (SELECT *, unnest([1, 5, 10, 25, 50]) AS within_pct FROM tiered WHERE gap IS NOT NULL)
GROUP BY tier, within_pct, next_threshold
"""

TIER_MIX_BY_PORTFOLIO_CODE = f"""{SHEET_CTES}
SELECT portfolio_code, tier, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY portfolio_code) AS share_of_code,
       count(*) / sum(count(*)) OVER (PARTITION BY tier) AS share_of_tier,
       row_number() OVER (PARTITION BY portfolio_code ORDER BY count(*) DESC, tier) = 1 AS is_main
FROM tiered WHERE tier IS NOT NULL AND portfolio_code IS NOT NULL GROUP BY portfolio_code, tier
"""

WEALTH_RANK = f"""{SHEET_CTES}
SELECT sheet_row, customer_id, wealth,
       CASE WHEN wealth IS NOT NULL THEN row_number() OVER (ORDER BY wealth NULLS LAST, sheet_row)
       END AS wealth_rank,
       tier
FROM tiered
"""

TIERS_WITHIN_PORTFOLIO_CODE = f"""{SHEET_CTES},
desks AS (
    SELECT sheet_row, portfolio_code, wealth,
           CASE WHEN wealth IS NOT NULL THEN row_number() OVER (
               PARTITION BY portfolio_code ORDER BY wealth NULLS LAST, sheet_row)
           END AS wealth_rank,
           {tier_sql("wealth", 5, within="PARTITION BY portfolio_code")} AS tier
    FROM kept
)
SELECT sheet_row, portfolio_code, wealth_rank, tier,
       min(wealth) OVER (PARTITION BY portfolio_code ORDER BY tier NULLS LAST
                         RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_threshold,
       next_threshold - wealth AS gap
FROM desks
"""

DECILES_BY_MEASURE = f"""{SHEET_CTES}
SELECT sheet_row,
       {tier_sql("income", 10)} AS income_decile,
       {tier_sql("margin", 10)} AS margin_decile,
       {tier_sql("tenure", 10)} AS tenure_decile,
       {tier_sql("mortgage_balance", 10)} AS mortgage_decile
FROM kept
"""

WEALTH_CONCENTRATION = f"""{SHEET_CTES},
owners AS (SELECT wealth, {tier_sql("wealth", 100)} AS centile FROM kept WHERE wealth > 0)
SELECT centile, count(*) AS row_count, min(wealth) AS min_wealth, sum(wealth) AS total_wealth,
       sum(wealth) / (SELECT sum(wealth) FROM owners) AS wealth_share,
       sum(sum(wealth)) OVER (ORDER BY centile) / (SELECT sum(wealth) FROM owners)
           AS cumulative_share
FROM owners GROUP BY centile
"""
