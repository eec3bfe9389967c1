"""Grouping survey answers into reporting buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket labels of the gender question, in report order.
GENDER_BUCKETS = ("Female", "Male", "Other")


def gender_bucket(answer: Column | str = "answer_id", female: str = "Female", male: str = "Male") -> Column:
    """'Female' or 'Male' when the answer equals that label exactly, else 'Other' (NULL included)."""
    a = F.col(answer) if isinstance(answer, str) else answer
    return (
        F.when(a == F.lit(female), F.lit("Female"))
        .when(a == F.lit(male), F.lit("Male"))
        .otherwise(F.lit("Other"))
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
