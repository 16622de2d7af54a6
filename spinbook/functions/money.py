"""Payout calculations for a player's best free-spin session."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Payout:
    """Payout rule: a multiplier on the session's chip winnings and a fixed chips-to-dollars conversion rate."""

    multiplier: int = 3
    chips_per_dollar: int = 10_000_000

    def chips(self, win: Column) -> Column:
        return (win * self.multiplier).cast("decimal(38,5)")

    def dollars(self, chips: Column) -> Column:
        return chips.cast("double") / self.chips_per_dollar

    def rounded_dollars(self, chips: Column) -> Column:
        """Convert chips to dollars, rounding once to the nearest cent with ties away from zero.

        High-precision decimal division would round to six places first, turning 0.00499999 into 0.01. Truncating
        to a tenth of a cent avoids this double rounding and cannot change the rounding direction.
        """
        mills = F.call_function("div", chips * 1000, F.lit(self.chips_per_dollar))
        return (mills.cast("decimal(20,0)") / 1000).cast("decimal(38,2)")


STANDARD_PAYOUT = Payout()
