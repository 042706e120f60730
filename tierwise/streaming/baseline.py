"""Baseline medians and tier thresholds, persisted once so all updates use the same values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.operators.frames import create_small_df
from tierwise.plans import cleaning, tiers
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.tables import VersionedTable


@dataclass(frozen=True)
class TierThresholds:
    """The ``(tier, threshold, next_threshold)`` of each non-empty tier, in ascending order."""

    rungs: tuple[tuple[int, float, float | None], ...]

    def tier(self, wealth: Column) -> Column:
        """Return the highest tier whose threshold is met (default 1), or null for null wealth."""
        tier = F.when(wealth.isNull(), None)
        for tier_number, threshold, _ in reversed(self.rungs):
            tier = tier.when(wealth >= threshold, tier_number)
        return tier.otherwise(1)

    def next_threshold(self, tier: Column) -> Column:
        """Return the wealth threshold of the next tier, or null if there is none."""
        cases = (
            F.when(tier == tier_number, threshold)
            for tier_number, _, threshold in self.rungs
        )
        return F.coalesce(*cases, F.lit(None).cast("double"))


def get_or_create_thresholds(
    sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> TierThresholds:
    """Read tier thresholds from ``frozen_ladder``, creating it from the sheet if missing."""
    table = VersionedTable(sheet.sparkSession, f"{output}/frozen_ladder")
    if not table.exists():
        table.replace(
            tiers.tier_ladder(tiers.assign_customer_tiers(sheet, rules), rules)
        )
    threshold_rows = (
        table.read().select("tier", "threshold", "next_threshold").collect()
    )
    return TierThresholds(tuple(sorted(threshold_rows)))


def get_or_create_fill_values(
    sheet: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> cleaning.FillValues:
    """Read the age and income fill values from ``frozen_medians``, creating it if missing."""
    table = VersionedTable(sheet.sparkSession, f"{output}/frozen_medians")
    if not table.exists():
        fill_values = cleaning.compute_fill_values(sheet, rules, ["age", "income"])
        schema = "column_name string, fill_value double"
        table.replace(create_small_df(sheet.sparkSession, fill_values.items(), schema))
    return dict(table.read().collect())
