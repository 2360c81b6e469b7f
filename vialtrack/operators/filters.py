"""Row filters on specimens: status, study, type and inventory ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE = 1

# Specimen type short names of the serum pull.
SERUM_TYPES = ("Serum B", "SerumB100", "SerumB300", "SerumG100", "SerumG300", "SerumG400")
# Specimen type short name of the plasma pull.
PLASMA_TYPES = ("Plasma",)
# Specimen type short name of the cohort pull.
COHORT_TYPES = ("PlasmaL1000",)

DEFAULT_STUDY = "KDCS"


def active(specimen: DataFrame, status: int = ACTIVE) -> DataFrame:
    """Specimens whose own status equals ``status``; the root's is not read."""
    return specimen.where(F.col("activity_status_id") == status).select(
        F.col("id").alias("specimen_id"), "inventory_id"
    )


def of_study(subject_rows: DataFrame, study: str = DEFAULT_STUDY) -> DataFrame:
    """Rows whose study short name equals ``study`` exactly."""
    return subject_rows.where(F.col("study") == F.lit(study))


def of_types(specimen: DataFrame, specimen_type: DataFrame, types=SERUM_TYPES) -> DataFrame:
    """Specimens whose type short name is one of ``types`` (exact match)."""
    wanted = specimen_type.where(F.col("name_short").isin(list(types))).select(
        F.col("id").alias("type_id"), F.col("name_short").alias("specimen_type")
    )
    return specimen.join(wanted, F.col("specimen_type_id") == F.col("type_id")).select(
        F.col("id").alias("specimen_id"), "specimen_type"
    )


def by_inventory_ids(specimen: DataFrame, keys: DataFrame, key: str = "inventory_id") -> DataFrame:
    """Specimens named by a key table (exact, case-sensitive match)."""
    return specimen.join(keys, specimen["inventory_id"] == keys[key], "left_semi")
