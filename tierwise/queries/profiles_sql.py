"""DuckDB reference SQL for the profiling queries."""

from tierwise.queries.common_sql import ARRAY_COLUMNS_SQL, SHEET_CTES, unpivot_sql
from tierwise.schema import AMOUNTS, FLAGS, SCORES, SHEET_COLUMNS, SHEET_TYPES

_NUMERIC = [column for column, sql_type in SHEET_TYPES.items() if sql_type != "string"]
_STATISTICS = {
    "count": "count({0})",
    "mean": "avg({0})",
    "std": "stddev_samp({0})",
    "min": "min({0})",
    "25%": "quantile_cont({0}, 0.25)",
    "50%": "quantile_cont({0}, 0.5)",
    "75%": "quantile_cont({0}, 0.75)",
    "max": "max({0})",
}

DESCRIBE_KEY_COLUMNS = SHEET_CTES + " UNION ALL ".join(
    f"""
    SELECT '{c}' AS column_name, count({c}) AS n_values, avg({c}) AS mean, stddev_samp({c}) AS std,
           min({c})::DOUBLE AS min_value, quantile_cont({c}, 0.25) AS p25,
           quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
           max({c})::DOUBLE AS max_value
    FROM sheet"""
    for c in ("tenure", "age", "wealth", "income", "income_level", *AMOUNTS)
)

_BY_STATISTIC = " UNION ALL ".join(f"""SELECT '{statistic}' AS statistic,
               {", ".join(f"{sql.format(column)}::DOUBLE AS {column}" for column in _NUMERIC)}
        FROM sheet""" for statistic, sql in _STATISTICS.items())
DESCRIBE_TABLE = f"""{SHEET_CTES}
SELECT statistic, customer_id, tenure, age, wealth, income, income_level, {ARRAY_COLUMNS_SQL}
FROM ({_BY_STATISTIC})
"""

NULL_PROFILE = f"""{SHEET_CTES},
counts AS (
    SELECT unnest({list(SHEET_TYPES)}) AS column_name,
           unnest({list(SHEET_TYPES.values())}) AS data_type,
           unnest([{", ".join(f"count(*) - count({c})" for c in SHEET_TYPES)}]) AS null_count,
           count(*) AS n
    FROM sheet
)
SELECT column_name, data_type, null_count,
       round_even(null_count / greatest(n, 1) * 100 * 10, 0) / 10 AS null_pct,
       (row_number() OVER (ORDER BY null_pct DESC, column_name))::INTEGER AS place
FROM counts QUALIFY place <= 20
"""

_ZERO_COLUMNS = {
    **{column: column for column in ("age", "wealth", "income", "outflows", *AMOUNTS)},
    "n_products": " + ".join(f"coalesce({flag}, 0)::BIGINT" for flag in FLAGS),
}
ZERO_PROFILE = SHEET_CTES + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({expr} = 0) AS zero_count,
           count(*) FILTER ({expr} < 0) AS negative_count, count(*) - count({expr}) AS null_count,
           zero_count / greatest(count(*), 1) AS zero_share
    FROM sheet""" for name, expr in _ZERO_COLUMNS.items())

MISSING_PATTERNS = f"""{SHEET_CTES},
gaps AS (
    SELECT list_sort(list_distinct(
        [{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in SHEET_COLUMNS)}])) AS names
    FROM sheet
)
SELECT coalesce(array_to_string(names, ','), '') AS missing_columns,
       len(names)::INTEGER AS n_missing, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM sheet) AS share
FROM gaps GROUP BY names
"""

INCOME_MISSING_CONTRAST = f"""{SHEET_CTES}
SELECT income IS NULL AS income_missing, name AS measure, count(*) AS row_count,
       count(value) AS n_values, avg(value) AS mean
FROM {unpivot_sql("sheet", ("age", "tenure", "wealth", *SCORES), keep="income")} GROUP BY ALL
"""

_OUTLIER_COLUMNS = ("tenure", "age", "wealth", "income", "margin", "outflows")
OUTLIER_PROFILE = f"""{SHEET_CTES},
long AS {unpivot_sql("sheet", _OUTLIER_COLUMNS)},
fences AS (
    SELECT name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM (SELECT unnest({list(_OUTLIER_COLUMNS)}) AS name) LEFT JOIN long USING (name) GROUP BY name
),
outside AS (
    SELECT name, value, count(*) AS n FROM long JOIN fences USING (name)
    WHERE value < low_fence OR value > high_fence GROUP BY ALL
)
SELECT name AS column_name, low_fence, high_fence,
       coalesce(sum(n) FILTER (value < low_fence), 0)::BIGINT AS n_below,
       coalesce(sum(n) FILTER (value > high_fence), 0)::BIGINT AS n_above,
       first(value ORDER BY n DESC, value DESC) AS top_outlier,
       coalesce(max(n), 0) AS top_outlier_rows
FROM fences LEFT JOIN outside USING (name) GROUP BY name, low_fence, high_fence
"""

VALUE_SHARES = f"""{SHEET_CTES},
categories AS (
    SELECT unnest(['household_type', 'portfolio_code', 'income_level']) AS column_name,
           unnest([household_type, portfolio_code, income_level::VARCHAR]) AS category
    FROM kept
)
SELECT column_name, category, count(*) AS row_count,
       round_even(count(*) / sum(count(*)) OVER (PARTITION BY column_name) * 1000, 0) / 1000
           AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
FROM categories WHERE category IS NOT NULL GROUP BY column_name, category
"""
