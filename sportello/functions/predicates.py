"""Shared filter predicates for the raw tables. Null values never match."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col

from sportello import codes
from sportello.functions.dates import timestamp_ntz_literal


def is_completed() -> Column:
    return col("stato") == codes.COMPLETED


def is_rejected() -> Column:
    return col("stato") == codes.REJECTED


def is_spend() -> Column:
    """Match completed debits."""
    return is_completed() & (col("importo") < 0)


def has_transaction_date() -> Column:
    return col("data_operazione").isNotNull()


def is_salary() -> Column:
    return col("tipo_operazione") == codes.SALARY


def is_card_payment() -> Column:
    return col("tipo_operazione") == codes.CARD_PAYMENT


def is_investment() -> Column:
    return col("categoria") == codes.INVESTMENT


def is_digital() -> Column:
    return col("canale").isin(*codes.DIGITAL_CHANNELS)


def recorded_before(cutoff: datetime) -> Column:
    """Match transaction rows ingested into the raw layer before `cutoff`."""
    return col("registrato_il") < timestamp_ntz_literal(cutoff)


def is_closed() -> Column:
    """Match churned customers or closed complaints. The negation also excludes null statuses."""
    return col("stato") == codes.CLOSED


def is_unresolved() -> Column:
    """Match complaints that are open or in progress."""
    return col("stato").isin(codes.OPEN, codes.IN_PROGRESS)


def is_high_priority() -> Column:
    return col("priorita").isin(*codes.HIGH_PRIORITIES)


def is_accepted() -> Column:
    return col("esito") == codes.ACCEPTED


def is_deletion() -> Column:
    """Match delete operations in the customer change log."""
    return col("operazione") == codes.DELETION
