"""Column expressions shared by the jobs (built-in Spark functions only)."""

from vialtrack.functions.dates import day_offset, day_text, iso_date
from vialtrack.functions.labels import (
    ALLOWED_SS_BOXES,
    STORAGE_PREFIX,
    allow_listed_storage,
    export_label,
    export_storage,
    report_label,
    strict_storage,
)
from vialtrack.functions.text import (
    rtrim_spaces,
    unmatched_message,
    whole_number_or_fail,
    is_whole_number,
)

__all__ = [
    "ALLOWED_SS_BOXES",
    "STORAGE_PREFIX",
    "allow_listed_storage",
    "day_offset",
    "day_text",
    "export_label",
    "export_storage",
    "is_whole_number",
    "iso_date",
    "report_label",
    "rtrim_spaces",
    "strict_storage",
    "unmatched_message",
    "whole_number_or_fail",
]
