"""Jobs that run the full analysis of a loaded sheet and write thirteen tables to one folder."""

import hashlib
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.jobs.controls import reconcile_row_counts
from tierwise.operators.columns import require_columns
from tierwise.operators.frames import union_all
from tierwise.operators.profiling import get_table_shape
from tierwise.plans import (
    distributions,
    enrichment,
    products,
    profiles,
    quality,
    tiers,
    young,
)
from tierwise.plans.layout import pack_columns, unpack_columns
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.schema import CATALOG_TYPES, ROW_TYPES
from tierwise.sources.inputs import (
    CATALOG_TABLE,
    SHEET_TABLE,
    read_catalog,
    read_sheet,
    get_table_path,
)
from tierwise.sources.published import Published
from tierwise.sources.storage import escape_glob
from tierwise.tasks import run_concurrently

log = logging.getLogger(__name__)

# The column summed to compute each table's control total.
CONTROL_COLUMNS = {
    "describe_key_columns": "p50",
    "describe_table": "wealth",
    "null_profile": "null_count",
    "cleaning_control_totals": "ids_distinct",
    "enrich_portfolio": "gap",
    "tier_ladder": "threshold",
    "upgrade_candidates": "sheet_row",
    "remaining_nulls": "null_count",
    "product_penetration": "holders",
    "top_products": "total",
    "age_wealth_density": "row_count",
    "young_investment_share": "row_count",
    "young_investment_histogram": "row_count",
}

_Builders = Mapping[str, Callable[[], DataFrame]]


def run_reports(
    spark: SparkSession, data_dir: str, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the raw profiles, the enriched table, and the tier, product and cohort reports.

    Each table is tagged with a fingerprint of its input files and rules. An interrupted run
    therefore resumes with the unfinished tables, while changed input rebuilds all of them.

    Returns:
        One row per table, with its name in ``report`` and its shape as read back.
    """
    sheet = read_sheet(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    tables = write_reports(
        sheet, catalog, output, _fingerprint_inputs(spark, data_dir, rules), rules
    )
    return union_all(
        get_table_shape(table).select(F.lit(name).alias("report"), "*")
        for name, table in tables.items()
    )


def write_reports(
    sheet: DataFrame,
    catalog: DataFrame,
    output: str,
    tag: str,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Publish the report tables not yet tagged with ``tag`` and return all thirteen by name."""
    require_columns(sheet, ROW_TYPES)
    require_columns(catalog, CATALOG_TYPES)
    publish = partial(_publish_stale_tables, sheet.sparkSession, output, tag)

    tables = publish(_get_sheet_builders(sheet, rules))
    enriched_df = unpack_columns(tables["enrich_portfolio"])
    row_counts = dict(
        tables["cleaning_control_totals"].select("stage", "row_count").collect()
    )
    reconcile_row_counts(
        row_counts["loaded"],
        enriched=enriched_df.count(),
        removed=row_counts["removed"],
    )
    build_key_columns = partial(
        profiles.key_columns_of, unpack_columns(tables["describe_table"])
    )
    derived_builders = {
        "describe_key_columns": build_key_columns,
        **_get_enriched_builders(enriched_df, catalog, rules),
    }
    return tables | publish(derived_builders)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``control_total`` of each ``report``, for comparing runs."""
    return union_all(
        table.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.expr(
                f"coalesce(sum(double({CONTROL_COLUMNS[name]})), 0) AS control_total"
            ),
        )
        for name, table in tables.items()
    )


def _get_sheet_builders(sheet: DataFrame, rules: Rules) -> _Builders:
    return {
        "describe_table": lambda: pack_columns(profiles.describe_table(sheet)),
        "null_profile": lambda: profiles.null_profile(sheet),
        "cleaning_control_totals": lambda: quality.control_totals(sheet, rules),
        "enrich_portfolio": lambda: pack_columns(enrichment.enrich(sheet, rules)),
    }


def _get_enriched_builders(
    enriched_df: DataFrame, catalog: DataFrame, rules: Rules
) -> _Builders:
    """Return builders that reuse the stored enriched table to avoid recomputing medians and tiers."""
    cohort_df = young.filter_young(enriched_df, rules)
    return {
        "tier_ladder": lambda: tiers.tier_ladder(
            tiers.restore_tier(enriched_df, rules), rules
        ),
        "upgrade_candidates": lambda: tiers.upgrade_candidates(enriched_df),
        "remaining_nulls": lambda: enrichment.find_remaining_nulls(enriched_df),
        "product_penetration": lambda: products.product_penetration(
            enriched_df, catalog, rules
        ),
        "top_products": lambda: products.top_products(enriched_df, rules),
        "age_wealth_density": lambda: distributions.compute_density_from_cleaned(
            enriched_df
        ),
        "young_investment_share": lambda: young.compute_investment_share(cohort_df),
        "young_investment_histogram": lambda: young.compute_investment_histogram(
            cohort_df
        ),
    }


def _publish_stale_tables(
    spark: SparkSession, output: str, tag: str, builders: _Builders
) -> dict[str, DataFrame]:
    """Write the tables not yet tagged with ``tag`` and return every table as read back."""

    def publish_if_stale(name: str) -> DataFrame:
        table = Published(spark, f"{output}/{name}")
        if table.has(tag):
            log.info("%s is up to date", name)
            return table.read()
        log.info("writing %s", name)
        return table.replace(builders[name](), tag)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(publish_if_stale, name) for name in builders)
            ),
        )
    )


def _fingerprint_inputs(spark: SparkSession, data_dir: str, rules: Rules) -> str:
    """Hash the rules and each input file's path, size and mtime, without opening the files."""
    paths = [
        escape_glob(get_table_path(data_dir, table))
        for table in (SHEET_TABLE, CATALOG_TABLE)
    ]
    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    digest = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(f"{rules!r} {digest}".encode()).hexdigest()[:16]
