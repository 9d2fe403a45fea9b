"""Campaign economics and other fixed parameters of the retention jobs."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Economics:
    """Value of keeping a customer and cost of contacting one.

    margin: value of a retained customer; cost: cost of one contact;
    max_rate: largest share of customers a campaign may contact;
    effect: assumed drop in churn probability caused by a contact.
    """

    margin: float = 100.0
    cost: float = 5.0
    max_rate: float = 0.30
    effect: float = 0.20

    def gain_per_score(self) -> Decimal:
        """margin * effect as an exact decimal, for exact profit sums."""
        return Decimal(repr(self.margin)) * Decimal(repr(self.effect))

    def cost_decimal(self) -> Decimal:
        return Decimal(repr(self.cost))


DEFAULT_ECONOMICS = Economics()

# Scores are summed as decimals of this scale so that profits can be compared
# exactly; three-decimal probabilities are represented without error.
SCORE_DECIMAL = "decimal(38,9)"
