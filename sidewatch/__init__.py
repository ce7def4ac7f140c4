"""Side-effect monitoring on Spark: risk scores, reporting deadlines and drug safety signals."""

from sidewatch.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
__version__ = "0.1.0"
