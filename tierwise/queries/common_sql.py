"""DuckDB SQL fragments shared by the reference queries.

The reference SQL is deliberately naive, using plain sorts, self-joins and built-in quantiles, so
that it verifies the distributed algorithms independently instead of reimplementing them.
"""

from tierwise.schema import FLAGS, HOUSEHOLD_COUNTS, INVESTMENTS, MEASURES, SHEET_TYPES


def unpivot_sql(source: str, columns: tuple[str, ...], keep: str = "sheet_row") -> str:
    """Build a subquery that unpivots to ``keep``, ``name`` and a double ``value``, keeping nulls."""
    selects = (
        f"SELECT {keep}, '{column}' AS name, {column}::DOUBLE AS value FROM {source}"
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def tier_sql(
    column: str, n_tiers: int, tie: str = "sheet_row", within: str = ""
) -> str:
    """Build an expression that assigns each row a tier from its rank by ``column``."""
    rank = f"row_number() OVER ({within} ORDER BY {column} NULLS LAST, {tie})"
    rank_range = f"greatest(count({column}) OVER ({within}) - 1, 1)"
    tier = f"greatest(1, ({n_tiers} * ({rank} - 1) + {rank_range} - 1) // {rank_range})"
    return f"CASE WHEN {column} IS NOT NULL THEN {tier}::INTEGER END"


def parse_amount_sql(text: str) -> str:
    """Build an expression that parses a currency string to a double, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({strip_currency_sql(text)}, '{NUMBER_PATTERN}')
                     AND isfinite(try_cast({strip_currency_sql(text)} AS DOUBLE))
                    THEN try_cast({strip_currency_sql(text)} AS DOUBLE) END"""


def strip_currency_sql(text: str) -> str:
    """Build an expression that strips euro signs, commas and surrounding whitespace."""
    whitespace = r"[\p{Z}\t\n\v\f\r\x{85}]+"
    return f"regexp_replace(regexp_replace({text}, '[€,]', '', 'g'), '^{whitespace}|{whitespace}$', '', 'g')"


NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIER_LABELS = "['Bronze', 'Silver', 'Gold', 'Platinum', 'Black']"
N_INVESTMENTS = " + ".join(f"coalesce({flag}, 0)::BIGINT" for flag in INVESTMENTS)
AGE_BAND = """CASE WHEN age BETWEEN 0 AND 30 THEN 'Young' WHEN age > 30 AND age <= 45 THEN 'Adult'
    WHEN age > 45 AND age <= 65 THEN 'Senior' WHEN age > 65 AND age <= 120 THEN 'Retired' END"""
ARRAY_COLUMNS_SQL = f"""[{", ".join(MEASURES)}] AS measures, [{", ".join(FLAGS)}] AS flags,
    [{", ".join(HOUSEHOLD_COUNTS)}] AS household_counts"""

_NAN_TO_NULL_SQL = ", ".join(
    f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"
    for column, sql_type in SHEET_TYPES.items()
    if sql_type == "double"
)

SHEET_CTES = f"""
WITH sheet AS (SELECT * REPLACE ({_NAN_TO_NULL_SQL}) FROM portfolio_rows),
kept AS (
    SELECT *, {N_INVESTMENTS} AS n_investments, (n_investments > 0)::INTEGER AS has_investment
    FROM sheet WHERE tenure IS DISTINCT FROM 9999
),
aged AS (
    SELECT *, {AGE_BAND} AS age_band FROM (
        SELECT * REPLACE (
            coalesce(nullif(age, 0), (SELECT median(nullif(age, 0)) FROM kept)) AS age)
        FROM kept
    )
),
young AS (SELECT * FROM aged WHERE age_band = 'Young'),
ranked AS (SELECT *, {tier_sql("wealth", 5)} AS tier FROM aged),
ladder AS (
    SELECT tier, {TIER_LABELS}[tier] AS tier_label, count(*) AS row_count,
           min(wealth) AS threshold, max(wealth) AS max_wealth,
           {TIER_LABELS}[lead(tier) OVER (ORDER BY tier)] AS next_tier_label,
           lead(min(wealth)) OVER (ORDER BY tier) AS next_threshold
    FROM ranked WHERE tier IS NOT NULL GROUP BY tier
),
tiered AS (
    SELECT ranked.*, tier_label, next_tier_label, next_threshold, next_threshold - wealth AS gap
    FROM ranked LEFT JOIN ladder USING (tier)
)"""

SHEET_AND_UPDATES_CTES = f"""{SHEET_CTES},
updates AS (
    SELECT DISTINCT * REPLACE ({_NAN_TO_NULL_SQL}), coalesce(changed_at, sent_at) AS effective_at
    FROM portfolio_updates
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_updates
    FROM updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY effective_at DESC, update_id DESC) = 1
)"""
