"""Features derived from the customer table and shared by several models."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, ln, pmod, when, xxhash64

from sportello.functions.dates import year_boundaries
from sportello.functions.rules import normalize_code

# Ages outside this range come from placeholder or mistyped birth dates.
PLAUSIBLE_AGE_RANGE = (18, 110)

NUM_FOLDS = 3


def assign_fold(key_col: str) -> Column:
    """Assign a fold by hashing `key_col`. Each row is scored by a model trained on the other folds."""
    return pmod(xxhash64(key_col), lit(NUM_FOLDS)).cast("int")


def log_of_positive(column: str) -> Column:
    return when(col(column) > 0, ln(col(column).cast("double")))


def plausible_age(as_of: date) -> Column:
    age = year_boundaries(lit(as_of), "data_nascita")
    return when(age.between(*PLAUSIBLE_AGE_RANGE), age)


def profile_predictors(as_of: date) -> dict[str, Column]:
    """Return the customer profile features, which exclude the customer ID and status."""
    return {
        "segment": normalize_code("segmento"),
        "age": plausible_age(as_of),
        "tenure": year_boundaries(lit(as_of), "data_apertura"),
        "log_aum": log_of_positive("aum"),
        "log_income": log_of_positive("reddito_annuo"),
        "credit_score": col("score_credito"),
    }
