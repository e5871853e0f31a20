"""The bank's business rules. Labels use the first matching condition; null conditions never match."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import trim, upper, when

from sportello.clock import add_months
from sportello.functions.aggregates import cast_money, safe_divide

# Minimum assets under management (AUM) for each value tier, in euros.
VALUE_TIER_THRESHOLDS = {
    "HIGH_VALUE": 500_000,
    "MID_VALUE": 100_000,
    "MASS_AFFLUENT": 10_000,
}
LOWEST_VALUE_TIER = "MASS"

# Churn risk thresholds: high-priority complaints for HIGH, total complaints for MEDIUM.
HIGH_RISK_COMPLAINTS = 2
MEDIUM_RISK_COMPLAINTS = 3

# Engagement labels, and the months without a transaction after which a customer is inactive.
ENGAGEMENT_LABELS = ("DORMANT", "INATTIVO", "MOLTO_ATTIVO", "ATTIVO", "POCO_ATTIVO")
INACTIVITY_MONTHS = 6


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Build a CASE WHEN expression returning the first matching label, or `default`."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def normalize_code(column: Column | str) -> Column:
    """Trim a code and convert it to uppercase."""
    return upper(trim(column))


def value_tier(
    aum: Column, floors: Mapping[str, int] = VALUE_TIER_THRESHOLDS
) -> Column:
    """Assign a customer value tier based on AUM. Null AUM maps to the lowest tier."""
    return first_match(
        {tier: aum >= min_aum for tier, min_aum in floors.items()}, LOWEST_VALUE_TIER
    )


def complaint_churn_risk(
    high_priority: Column,
    complaints: Column,
    high: int = HIGH_RISK_COMPLAINTS,
    medium: int = MEDIUM_RISK_COMPLAINTS,
) -> Column:
    """Classify a customer's churn risk by complaint count and priority."""
    conditions = {
        "HIGH": high_priority >= high,
        "MEDIUM": complaints >= medium,
        "LOW": complaints >= 1,
    }
    return first_match(conditions, "NONE")


def engagement_status(
    last_day: Column,
    transactions: Column,
    as_of: date,
    very_active: int = 50,
    active: int = 10,
) -> Column:
    """Classify customer engagement. Recent inactivity takes precedence over transaction volume."""
    conditions = {
        "DORMANT": last_day.isNull(),
        "INATTIVO": last_day < add_months(as_of, -INACTIVITY_MONTHS),
        "MOLTO_ATTIVO": transactions >= very_active,
        "ATTIVO": transactions >= active,
    }
    return first_match(conditions, "POCO_ATTIVO")


def performance_tier(
    active: Column,
    satisfaction: Column,
    star: int = 30,
    star_satisfaction: float = 3.5,
    growing: int = 15,
    niche: int = 5,
) -> Column:
    """Assign a package performance tier based on active customer count and satisfaction."""
    conditions = {
        "STAR": (active >= star) & (satisfaction >= star_satisfaction),
        "GROWING": active >= growing,
        "NICHE": active >= niche,
    }
    return first_match(conditions, "UNDERPERFORMING")


def recurring_revenue(
    customer_count: Column, monthly_fee: Column, months: int = 1
) -> Column:
    """Compute the fee revenue from `customer_count` customers over `months`."""
    return cast_money(monthly_fee * (customer_count * months))


def digital_share(digital_count: Column | str, transactions: Column | str) -> Column:
    """Compute the share of digital transactions. Unknown channels count as non-digital."""
    return safe_divide(digital_count, transactions)
