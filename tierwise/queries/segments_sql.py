"""DuckDB reference SQL for the segment and distribution queries."""

from tierwise.queries.common_sql import AGE_BAND, SHEET_CTES, unpivot_sql
from tierwise.schema import FLAGS, SCORES

_PROFILE = ("tenure", "age", "wealth", "income", "margin", *SCORES)
_PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

SEGMENT_SUMMARY = f"""{SHEET_CTES},
named AS (
    SELECT *, coalesce(age_band, 'Unbanded') AS band, coalesce(tier_label, 'Untiered') AS rung
    FROM tiered
)
SELECT coalesce(band, 'All') AS age_band, coalesce(rung, 'All') AS tier_label,
       count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum(wealth), 0) AS total_wealth, median(wealth) AS median_wealth,
       avg(tenure) AS mean_tenure, avg(has_investment) AS investor_share
FROM named GROUP BY CUBE (band, rung) HAVING count(*) > 0
"""

PENETRATION_BY_SEGMENT = f"""{SHEET_CTES},
flagged AS (
    SELECT coalesce(age_band, 'Unbanded') AS age_band, coalesce(tier, 0) AS tier, customer_id,
           unnest({list(FLAGS)}) AS product, unnest([{", ".join(FLAGS)}]) AS flag
    FROM tiered
)
SELECT age_band, tier, product, count(*) FILTER (flag = 1) AS holders,
       count(DISTINCT customer_id) AS customers,
       coalesce(holders / nullif(customers, 0), 0) AS share
FROM flagged GROUP BY age_band, tier, product
"""

CHILD_ACCOUNT_BAND_SHIFT = f"""{SHEET_CTES},
treated AS (
    SELECT 'filled' AS zero_age, age, has_investment FROM aged
    UNION ALL
    SELECT 'kept', coalesce(age, (SELECT median(age) FROM kept)), has_investment FROM kept
)
SELECT zero_age, coalesce({AGE_BAND}, 'Unbanded') AS age_band, count(*) AS row_count,
       sum(has_investment)::BIGINT AS investors, avg(has_investment) AS investor_share
FROM treated GROUP BY ALL
"""

AGE_WEALTH_DENSITY = f"""{SHEET_CTES}
SELECT (5 * floor(age / 5))::BIGINT AS age_from, floor(log10(wealth))::INTEGER AS wealth_power,
       count(*) AS row_count
FROM aged WHERE wealth > 0 AND age IS NOT NULL GROUP BY ALL
"""

INCOME_HISTOGRAM_BY_AGE_BAND = f"""{SHEET_CTES},
binned AS (
    SELECT coalesce(age_band, 'Unbanded') AS age_band,
           min(income) OVER () AS lo, max(income) OVER () AS hi,
           CASE WHEN lo = hi THEN 1
                ELSE least(25, 1 + floor(25 * (income - lo) / (hi - lo)))::INTEGER END AS bin
    FROM aged WHERE income IS NOT NULL
)
SELECT age_band, bin, lo + (bin - 1) * (hi - lo) / 25 AS bin_from,
       lo + bin * (hi - lo) / 25 AS bin_to, count(*) AS row_count
FROM binned GROUP BY ALL
"""

WEALTH_BY_AGE = f"""{SHEET_CTES}
SELECT (10 * floor(age / 10))::INTEGER AS age_from, count(*) AS row_count,
       quantile_cont(wealth, 0.25) AS p25, median(wealth) AS p50,
       quantile_cont(wealth, 0.75) AS p75, max(wealth) AS max_wealth,
       coalesce(sum(wealth), 0) AS total_wealth
FROM aged WHERE age BETWEEN 0 AND 120 GROUP BY age_from
"""

CORRELATION_MATRIX = f"""{SHEET_CTES},
names AS (SELECT unnest({[*_PROFILE, "income_level"]}) AS name),
long AS (SELECT * FROM {unpivot_sql("kept", (*_PROFILE, "income_level"))} WHERE value IS NOT NULL),
points AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y
    FROM long a JOIN long b USING (sheet_row) WHERE a.name < b.name
)
SELECT column_a, column_b, count(x) AS n_pairs, {_PEARSON} AS correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN points USING (column_a, column_b) GROUP BY column_a, column_b
"""

_TRAITS = ("age", "tenure", "income", "score_engagement")
WEALTH_RANK_CORRELATION = f"""{SHEET_CTES},
points AS (
    SELECT name,
           rank() OVER (PARTITION BY name ORDER BY value)
               + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY name ORDER BY wealth)
               + (count(*) OVER (PARTITION BY name, wealth) - 1) / 2 AS y
    FROM {unpivot_sql("kept", _TRAITS, keep="wealth")} WHERE value IS NOT NULL AND wealth IS NOT NULL
)
SELECT name AS measure, count(x) AS n_pairs, {_PEARSON} AS correlation
FROM (SELECT unnest({list(_TRAITS)}) AS name) LEFT JOIN points USING (name) GROUP BY name
"""

PORTFOLIO_CODE_SEPARATION = f"""{SHEET_CTES},
long AS (
    SELECT *, avg(value) OVER (PARTITION BY name) AS overall,
           avg(value) OVER (PARTITION BY name, portfolio_code) AS of_class
    FROM {unpivot_sql("kept", _PROFILE, keep="portfolio_code")}
    WHERE value IS NOT NULL AND portfolio_code IS NOT NULL
)
SELECT name AS column_name, count(value) AS n_values, count(DISTINCT portfolio_code) AS n_classes,
       CASE WHEN min(value) < max(value)
            THEN sum((of_class - overall) ** 2) / sum((value - overall) ** 2) END AS separation,
       (row_number() OVER (ORDER BY separation DESC NULLS LAST, name))::INTEGER AS place
FROM (SELECT unnest({list(_PROFILE)}) AS name) LEFT JOIN long USING (name) GROUP BY name
"""
