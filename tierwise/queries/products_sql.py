"""DuckDB reference SQL for the product queries."""

from tierwise.queries.common_sql import SHEET_CTES
from tierwise.schema import (
    ACCOUNTS,
    CARDS,
    EVERYDAY_PRODUCTS,
    FINANCING,
    FLAGS,
    PROTECTION,
)

_FLAGGED = f"""{SHEET_CTES},
products AS (SELECT unnest({list(FLAGS)}) AS product),
flagged AS (
    SELECT sheet_row, customer_id, unnest({list(FLAGS)}) AS product,
           unnest([{", ".join(FLAGS)}]) AS flag_value
    FROM kept
),
held AS (SELECT * FROM flagged WHERE flag_value = 1),
totals AS (
    SELECT product, coalesce(sum(flag_value), 0)::BIGINT AS total,
           count(*) FILTER (flag_value = 1) AS holders,
           count(sheet_row) - count(flag_value) AS null_rows,
           count(*) FILTER (flag_value NOT IN (0, 1)) AS other_rows
    FROM products LEFT JOIN flagged USING (product) GROUP BY product
),
pairs AS (
    SELECT product_a, product_b, both_rows, a.holders AS a_rows, b.holders AS b_rows,
           both_rows / a_rows AS confidence,
           confidence / (b_rows / (SELECT count(*) FROM kept)) AS lift
    FROM (
        SELECT a.product AS product_a, b.product AS product_b, count(*) AS both_rows
        FROM held a JOIN held b USING (sheet_row) WHERE a.product != b.product GROUP BY ALL
    )
    JOIN totals a ON a.product = product_a JOIN totals b ON b.product = product_b
)"""

INDICATOR_TOTALS = f"{_FLAGGED} SELECT * FROM totals"

PRODUCT_CROSS_HOLDING = f"{_FLAGGED} SELECT * FROM pairs"

PRODUCT_PENETRATION = f"""{_FLAGGED}
SELECT product, holders, customers,
       printf('%.2f%%', CASE WHEN customers > 0 THEN holders / customers * 100 ELSE 0 END)
           AS percent_text,
       (row_number() OVER (ORDER BY holders DESC, product))::INTEGER AS place
FROM (SELECT *, (SELECT count(DISTINCT customer_id) FROM kept) AS customers FROM totals)
JOIN product_catalog USING (product) WHERE in_report
"""

FAMILY_PENETRATION = f"""{_FLAGGED},
owned AS (
    SELECT product_family AS family, customer_id, count(DISTINCT product) AS n
    FROM held JOIN product_catalog USING (product) WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT *, holders / greatest((SELECT count(DISTINCT customer_id) FROM kept), 1) AS share FROM (
    SELECT product_family,
           (count(*) FILTER (product IN {FLAGS}))::INTEGER AS n_products,
           (count(*) FILTER (product NOT IN {FLAGS}))::INTEGER AS n_absent,
           (SELECT count(*) FROM owned WHERE family = product_family) AS holders,
           (SELECT count(*) FROM owned WHERE family = product_family AND n > 1) AS multi_holders
    FROM product_catalog WHERE product_family IS NOT NULL GROUP BY product_family
)
"""

TOP_PRODUCTS = f"""{_FLAGGED}
SELECT product, total, (row_number() OVER (ORDER BY total DESC, product))::INTEGER AS place
FROM totals WHERE product IN {EVERYDAY_PRODUCTS} QUALIFY place <= 10
"""

EVERYDAY_PRODUCT_FLAGS = f"""{SHEET_CTES}
SELECT sheet_row, customer_id, {", ".join(EVERYDAY_PRODUCTS)} FROM kept
"""

PRODUCT_FAMILY_COUNTS = f"""{SHEET_CTES}
SELECT sheet_row, customer_id,
       list_sum([0, {", ".join(ACCOUNTS)}])::BIGINT AS n_accounts,
       list_sum([0, {", ".join(CARDS)}])::BIGINT AS n_cards,
       n_investments,
       list_sum([0, {", ".join(PROTECTION)}])::BIGINT AS n_protection,
       list_sum([0, {", ".join(FINANCING)}])::BIGINT AS n_financing,
       len([n FOR n IN [n_accounts, n_cards, n_investments, n_protection, n_financing]
            IF n > 0])::INTEGER AS n_families
FROM kept
"""

PRODUCT_HOLDINGS_LONG = f"""{_FLAGGED}
SELECT sheet_row, product, customer_id, flag_value, product_family
FROM flagged LEFT JOIN product_catalog USING (product) WHERE flag_value != 0
"""

NEXT_PRODUCT_OFFER = f"""{_FLAGGED}
SELECT held.sheet_row, held.customer_id, product_b AS offer, product_a AS because_of, confidence
FROM held
JOIN pairs ON product_a = held.product
JOIN flagged ON flagged.sheet_row = held.sheet_row AND flagged.product = product_b
WHERE starts_with(product_b, 'inv_') AND coalesce(flagged.flag_value, 0) = 0
QUALIFY row_number() OVER (
    PARTITION BY held.sheet_row ORDER BY confidence DESC, offer, because_of) = 1
"""

FREQUENT_PRODUCT_BUNDLES = f"""{_FLAGGED},
subsets AS (
    WITH RECURSIVE grown AS (
        SELECT sheet_row, product AS bundle, product AS last, 1 AS n_products FROM held
        UNION ALL
        SELECT sheet_row, bundle || ',' || product, product, n_products + 1
        FROM grown JOIN held USING (sheet_row) WHERE product > last
    )
    SELECT * FROM grown WHERE n_products > 1
)
SELECT bundle, n_products, count(*) AS holders, count(*) / (SELECT count(*) FROM kept) AS support
FROM subsets GROUP BY bundle, n_products
HAVING count(*) >= 2 AND 200 * count(*) >= (SELECT count(*) FROM kept)
"""
