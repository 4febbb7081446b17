"""Business assumptions and defaults shared by all jobs."""

from dataclasses import dataclass

from callrank.functions.sql import literal

SEED = 42
FOLD_COUNT = 5
# Top-k percentage cutoffs at which lift and gain are reported.
TOP_PERCENTAGES = (10, 20, 30)
# Ratios of conversion value to contact cost used in sensitivity tables.
VALUE_COST_RATIOS = (5, 10, 20, 50)


@dataclass(frozen=True)
class Economics:
    """Cost per call and value per conversion."""

    cost: float = 1.0
    value: float = 20.0

    def __post_init__(self) -> None:
        if self.cost <= 0 or self.value <= 0:
            raise ValueError("cost and value must be positive")

    @property
    def break_even(self) -> float:
        """The conversion probability at which a call's expected profit is zero."""
        return self.cost / self.value

    def profit(self, conversions: str, contacts: str) -> str:
        """Return a SQL expression for profit, given conversion and contact counts."""
        value = literal(float(self.value))
        cost = literal(float(self.cost))
        return f"({value} * ({conversions}) - {cost} * ({contacts}))"


DEFAULT_ECONOMICS = Economics()
