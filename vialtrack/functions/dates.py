"""Date handling for requests and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text: Column) -> Column:
    """Read text as an ISO ``yyyy-MM-dd`` calendar date, NULL otherwise.

    Only the exact form is accepted: ``2019/03/04``, ``04-03-2019``, empty
    text, ``n/a`` and impossible dates such as ``2013-02-30`` give NULL.
    """
    return F.when(
        text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd")
    )


def day_text(ts: Column) -> Column:
    """Print a timestamp's calendar date as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def day_offset(drawn: Column, requested: Column) -> Column:
    """Signed calendar days from the requested date to the draw date.

    Time of day is ignored.
    """
    return F.datediff(F.to_date(drawn), requested)
