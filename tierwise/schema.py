"""Column groups and schemas for the customer sheet."""

AMOUNTS = (
    "margin",
    "credit_balance",
    "revolving_balance",
    "mortgage_balance",
    "payroll_amount",
    "direct_debits",
    "pos_turnover",
)
SCORES = (
    "score_engagement",
    "score_attrition",
    "score_savings",
    "score_daily",
    "score_acquisition",
    "score_financing",
    "score_payments",
    "score_transactions",
    "score_protection",
    "score_inactionable",
    "score_actionability",
)

# Product flags: 1 means held and 0 means not held. Source data also has other values and nulls.
ACCOUNTS = (
    "acct_standard",
    "acct_business",
    "acct_premium",
    "acct_senior",
    "acct_child",
    "acct_starter",
)
CARDS = (
    "card_freelance",
    "card_direct",
    "card_regular",
    "card_youth",
    "card_junior",
    "card_plus",
    "card_prestige",
    "card_senior",
)
INVESTMENTS = (
    "inv_savings",
    "inv_fund",
    "inv_fund_external",
    "inv_pension",
    "inv_pension_group",
    "inv_pension_employer",
    "inv_pension_other",
    "inv_deposit",
    "inv_structured",
    "inv_long_term",
    "inv_managed",
    "inv_annuity_life",
    "inv_annuity_term",
    "inv_annuity_group",
    "inv_bond",
    "inv_fixed_income",
)
PROTECTION = ("prot_life", "prot_unit_linked", "prot_other")
FINANCING = (
    "loan_fixed",
    "loan_variable",
    "loan_mortgage_fixed",
    "loan_mortgage_mixed",
    "loan_mortgage",
    "loan_mortgage_variable",
)
FLAGS = (*ACCOUNTS, *CARDS, *INVESTMENTS, "sav_basic", *PROTECTION, *FINANCING)
EVERYDAY_PRODUCTS = (*ACCOUNTS, *CARDS, "inv_savings", "sav_basic")

HOUSEHOLD_COUNTS = (
    "household_retired",
    "household_18_45",
    "household_46_65",
    "household_minors",
    "household_size",
)
HOUSEHOLD = (*HOUSEHOLD_COUNTS, "household_type")
MEASURES = (*AMOUNTS, *SCORES, "phase", "outflows")

# The 74 columns of the source sheet and their SQL types, in sheet order.
SHEET_TYPES = {
    "customer_id": "bigint",
    "tenure": "bigint",
    "age": "double",
    "wealth": "double",
    "income": "double",
    "income_level": "bigint",
    "spend_text": "string",
    **dict.fromkeys((*AMOUNTS, *SCORES, "phase"), "double"),
    **dict.fromkeys(FLAGS, "int"),
    **dict.fromkeys(HOUSEHOLD_COUNTS, "bigint"),
    "household_type": "string",
    "outflows": "double",
    "portfolio_code": "string",
}
SHEET_COLUMNS = tuple(SHEET_TYPES)

# A loaded sheet adds a unique row number, used as a tiebreaker. An update is a full row image
# resent after a change.
ROW_TYPES = {"sheet_row": "bigint", **SHEET_TYPES}
UPDATE_TYPES = {
    "update_id": "bigint",
    "changed_at": "timestamp",
    "sent_at": "timestamp",
    **SHEET_TYPES,
}
CATALOG_TYPES = {
    "product": "string",
    "product_family": "string",
    "in_report": "boolean",
}
