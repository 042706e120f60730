"""Business rule configuration for the analysis."""

from dataclasses import dataclass
from itertools import pairwise


@dataclass(frozen=True)
class Rules:
    """Thresholds, labels and options shared by cleaning, enrichment and reporting.

    Attributes:
        non_customer_tenure: Sentinel tenure value that marks non-customers.
        age_edges: Bin edges of the age bands. Each band includes its upper bound. The first band
            (the young cohort) also includes its lower bound.
        age_labels: One label per age band.
        tier_labels: One label per wealth tier, in ascending order of wealth.
        zero_age_is_missing: Treat age 0 as missing and impute it. If false, age 0 is kept and
            treated as a child account.
        currency_words: Words such as "euro" to strip from spend text along with the euro sign.
        income_by_level: Impute income by income level and add ``income_missing``, instead of
            using the global median. Streaming jobs always use the global median.
        label_unknown_households: Cast household columns to string and replace nulls with "unknown".
        seed: Random seed for reproducible sampling, train/test splits and model training.
    """

    non_customer_tenure: int = 9999
    age_edges: tuple[float, ...] = (0, 30, 45, 65, 120)
    age_labels: tuple[str, ...] = ("Young", "Adult", "Senior", "Retired")
    tier_labels: tuple[str, ...] = ("Bronze", "Silver", "Gold", "Platinum", "Black")
    zero_age_is_missing: bool = True
    currency_words: tuple[str, ...] = ()
    income_by_level: bool = False
    label_unknown_households: bool = False
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.age_labels or len(self.age_edges) != len(self.age_labels) + 1:
            raise ValueError("age_edges needs exactly one more entry than age_labels")
        if any(low >= high for low, high in pairwise(self.age_edges)):
            raise ValueError("age_edges must increase")
        if len(self.tier_labels) < 2:
            raise ValueError("tier_labels needs at least two tiers")

    @property
    def n_tiers(self) -> int:
        return len(self.tier_labels)


DEFAULT_RULES = Rules()
