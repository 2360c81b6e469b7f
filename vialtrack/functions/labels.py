"""Storage labels and the storage rules of the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Container labels starting with this prefix hold specimens already pulled.
STORAGE_PREFIX = "SS"

# SS boxes whose specimens the request pulls may still use: SSBH08 to SSBH15
# and SSBJ01 to SSBJ06.
ALLOWED_SS_BOXES = (
    "SSBH08", "SSBH09", "SSBH10", "SSBH11", "SSBH12", "SSBH13", "SSBH14", "SSBH15",
    "SSBJ01", "SSBJ02", "SSBJ03", "SSBJ04", "SSBJ05", "SSBJ06",
)


def export_label(label: Column, position: Column) -> Column:
    """Container label followed by the position; NULL if either is NULL."""
    return F.concat(label, position)


def report_label(label: Column, position: Column) -> Column:
    """The label printed in pick lists: the container label alone when the
    position is NULL, NULL when there is no container."""
    return F.when(label.isNotNull(), F.concat(label, F.coalesce(position, F.lit(""))))


def export_storage(label: Column, prefix: str = STORAGE_PREFIX) -> Column:
    """Export rule: drop prefixed containers, keep unplaced specimens."""
    return label.isNull() | ~label.startswith(prefix)


def allow_listed_storage(
    label: Column, prefix: str = STORAGE_PREFIX, allowed=ALLOWED_SS_BOXES
) -> Column:
    """Request-pull rule: placed specimens outside prefixed containers, plus
    the listed prefixed boxes.  Case-sensitive."""
    return label.isNotNull() & (~label.startswith(prefix) | label.isin(list(allowed)))


def strict_storage(label: Column, prefix: str = STORAGE_PREFIX) -> Column:
    """Cohort-pull rule: placed specimens outside every prefixed container."""
    return label.isNotNull() & ~label.startswith(prefix)
