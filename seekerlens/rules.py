"""Business rules for the metrics: thresholds, weights and prices.

Every operator that depends on a rule accepts a ``Rules`` instance, so a definition can be
overridden in one place: ``Rules(churn=ChurnRule(idle_days=45))``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from seekerlens.functions.labels import ColumnOrName, as_column, bucketize, first_match


@dataclass(frozen=True)
class ChurnRule:
    """Churn thresholds: at least `tenure_days` since signup and more than `idle_days` inactive."""

    tenure_days: int = 90
    idle_days: int = 30

    def old_enough(self) -> Column:
        return F.col("days_since_signup") >= self.tenure_days

    def idle(self) -> Column:
        return F.col("days_since_active") > self.idle_days


@dataclass(frozen=True)
class EngagementRule:
    """Minimum event counts for the high and medium engagement segments."""

    high: int = 10
    medium: int = 3

    def segment(self, event_count: ColumnOrName) -> Column:
        return bucketize(event_count, {"high": self.high, "medium": self.medium}, "low")


@dataclass(frozen=True)
class HealthWeights:
    """Component weights for the health score, which ranges from 0 to 100."""

    activation: float = 0.35
    responsiveness: float = 0.30
    retention: float = 0.25
    relevance: float = 0.10


@dataclass(frozen=True)
class Prices:
    """Value per user outcome and acquisition cost per channel, in dollars."""

    invite: float = 150
    application: float = 70
    activation: float = 30
    cost_by_source: Mapping[str, float] = field(
        default_factory=lambda: {"paid_ad": 50, "referral": 30, "email": 20}
    )
    other_cost: float = 10

    def value(
        self,
        invited: ColumnOrName,
        application_count: ColumnOrName,
        activated: ColumnOrName,
    ) -> Column:
        """Compute user value from the application count and the 0/1 invited and activated flags."""
        cents = (
            as_column(invited).cast("long") * round(100 * self.invite)
            + as_column(application_count).cast("long") * round(100 * self.application)
            + as_column(activated).cast("long") * round(100 * self.activation)
        )
        return cents / 100

    def cost(self, source: ColumnOrName) -> Column:
        """Return the acquisition cost of a user from `source`."""
        channel = as_column(source)
        cases = [
            (channel == name, float(cost)) for name, cost in self.cost_by_source.items()
        ]
        return first_match(cases, float(self.other_cost))


@dataclass(frozen=True)
class Rules:
    """The complete set of business rules."""

    churn: ChurnRule = field(default_factory=ChurnRule)
    engagement: EngagementRule = field(default_factory=EngagementRule)
    health: HealthWeights = field(default_factory=HealthWeights)
    prices: Prices = field(default_factory=Prices)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Mapping[str, object]]) -> "Rules":
        """Build rules from the defaults and overrides such as ``{"churn": {"idle_days": 45}}``."""
        defaults = cls()
        rules = {
            name: replace(getattr(defaults, name), **overrides)
            for name, overrides in settings.items()
        }
        return cls(**rules)


DEFAULT_RULES = Rules()
