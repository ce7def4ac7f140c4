"""Statistics for 2x2 contingency tables of report counts."""

from __future__ import annotations

from collections.abc import Sequence
from math import pi, prod, sqrt
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from sidewatch.functions.integers import is_at_least

# Standard signal detection criteria (Evans, Waller and Davis, 2001).
MIN_REPORTS = 3
MIN_PRR = 2
MIN_CHI_SQUARE = 4

_Z_95 = 1.96


class ContingencyTable(NamedTuple):
    """A 2x2 table of report counts for a drug-symptom pair. Ratios are null on division by zero."""

    both_count: Column
    drug_only: Column
    symptom_only: Column
    neither_count: Column

    @classmethod
    def from_columns(cls) -> ContingencyTable:
        """Build a table from the four columns that match its field names."""
        return cls(*map(col, cls._fields))

    @classmethod
    def from_margins(
        cls,
        both_count: Column,
        drug_total: Column,
        symptom_total: Column,
        total: Column,
    ) -> ContingencyTable:
        """Build a table from the co-occurrence count, the marginal totals and the grand total."""
        return cls(
            both_count,
            drug_total - both_count,
            symptom_total - both_count,
            total - drug_total - symptom_total + both_count,
        )

    def proportional_reporting_ratio(self) -> Column:
        """Return the PRR: the symptom's proportion of the drug's reports divided by its proportion of all others."""
        a, b, c, d = self
        return _ratio([a, c + d], [a + b, c])

    def odds_ratio(self) -> Column:
        """Return the odds of the symptom in the drug's reports divided by its odds in all other reports."""
        a, b, c, d = self
        return _ratio([a, d], [b, c])

    def odds_ratio_interval(self) -> tuple[Column, Column]:
        """Return the odds ratio's 95% confidence interval (Woolf, 1955). Bounds are null if any cell is zero."""
        error_factor = exp(
            _Z_95 * F.sqrt(sum(try_divide(lit(1), cell) for cell in self))
        )
        return self.odds_ratio() / error_factor, self.odds_ratio() * error_factor

    def chi_square(self, corrected: bool = False) -> Column:
        """Return Pearson's chi-square. Set `corrected` for Yates's continuity correction (safer for small counts)."""
        a, b, c, d = self
        total = a + b + c + d
        abs_diff = F.abs(_exact_product(a, d) - _exact_product(b, c)).cast("double")
        if corrected:
            abs_diff = greatest(abs_diff - total / 2, lit(0.0))
        return _ratio([total, abs_diff, abs_diff], [a + b, c + d, a + c, b + d])

    def without_empty_cells(self) -> ContingencyTable:
        """Add 0.5 to every cell if any is zero (Haldane, 1956), so the odds ratio's confidence interval is defined."""
        correction = when(least(*self) == 0, 0.5).otherwise(0.0)
        return ContingencyTable(*(cell + correction for cell in self))

    def is_signal(self) -> Column:
        """Check that all three signal criteria are met, using exact, overflow-safe integer comparisons. Never null."""
        a, b, c, d = self
        total = a + b + c + d
        margins = [a + b, c + d, a + c, b + d]
        is_eligible = (a >= MIN_REPORTS) & (c > 0) & (b + d > 0)
        meets_min_prr = is_at_least([[a, c + d]], [[lit(MIN_PRR), a + b, c]])
        # Expand (ad - bc)^2 and move the cross term to the right-hand side so that no term is negative.
        squared_terms = [[total, a, a, d, d], [total, b, b, c, c]]
        cross_term = [lit(2), total, a, b, c, d]
        meets_min_chi_square = is_at_least(
            squared_terms, [cross_term, [lit(MIN_CHI_SQUARE), *margins]]
        )
        return coalesce(is_eligible & meets_min_prr & meets_min_chi_square, lit(False))


def p_value(chi_square: Column) -> Column:
    """Return an upper bound on the p-value, with relative error under 6% (Abramowitz and Stegun, 7.1.13)."""
    return (
        sqrt(8 / pi)
        * exp(-chi_square / 2)
        / (F.sqrt(chi_square) + F.sqrt(chi_square + 8 / pi))
    )


def _exact_product(left: Column, right: Column) -> Column:
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def _ratio(numerators: Sequence[Column], denominators: Sequence[Column]) -> Column:
    """Divide the product of `numerators` by the product of `denominators`."""
    return try_divide(
        *(
            prod(factor.cast("double") for factor in factors)
            for factors in (numerators, denominators)
        )
    )
