"""Text cleaning and report messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"

UNMATCHED_PREFIX = "no specimens found for patient: patient: "


def rtrim_spaces(text: Column) -> Column:
    """Remove trailing spaces; leading spaces and case are kept."""
    return F.rtrim(text)


def is_whole_number(text: Column) -> Column:
    """True when the text is a whole number that fits an int."""
    return text.rlike(WHOLE_NUMBER_PATTERN) & text.try_cast("int").isNotNull()


def whole_number_or_fail(text: Column, what: str) -> Column:
    """Parse a whole number; NULL stays NULL, anything else fails the job.

    A malformed count must never be read as "no count".
    """
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(is_whole_number(text), text.try_cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), text)).cast("int")
        )
    )


def unmatched_message(key_text: Column, date_text: Column) -> Column:
    """The miss line of a request, built from the request text as given."""
    return F.concat(
        F.lit(UNMATCHED_PREFIX),
        F.coalesce(key_text, F.lit("")),
        F.lit(", date: "),
        F.coalesce(date_text, F.lit("")),
    )
