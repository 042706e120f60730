"""Customer-portfolio analytics on Spark: load, profile, clean, tier, report and export."""

from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]
