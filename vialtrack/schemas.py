"""Declared schemas of the inventory source tables and of the export table."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


QUANTITY = DecimalType(20, 10)

SPECIMEN = _schema(
    ("id", LongType()),
    ("inventory_id", StringType()),
    ("top_specimen_id", LongType()),
    ("collection_event_id", LongType()),
    ("original_collection_event_id", LongType()),
    ("parent_specimen_id", LongType()),
    ("processing_event_id", LongType()),
    ("origin_info_id", LongType()),
    ("specimen_type_id", LongType()),
    ("current_center_id", LongType()),
    ("activity_status_id", IntegerType()),
    ("created_at", TimestampNTZType()),
    ("quantity", QUANTITY),
    ("version", IntegerType()),
)
SPECIMEN_TYPE = _schema(("id", LongType()), ("name", StringType()), ("name_short", StringType()))
STUDY = _schema(("id", LongType()), ("name_short", StringType()), ("name", StringType()))
CENTER = _schema(("id", LongType()), ("name_short", StringType()))
CONTAINER_TYPE = _schema(("id", LongType()), ("name_short", StringType()))
COLLECTION_EVENT = _schema(
    ("id", LongType()),
    ("patient_id", LongType()),
    ("visit_number", IntegerType()),
    ("activity_status_id", IntegerType()),
)
PATIENT = _schema(
    ("id", LongType()),
    ("pnumber", StringType()),
    ("study_id", LongType()),
    ("created_at", TimestampNTZType()),
)
EVENT_ATTR = _schema(
    ("id", LongType()),
    ("collection_event_id", LongType()),
    ("study_event_attr_id", LongType()),
    ("value", StringType()),
)
CONTAINER = _schema(
    ("id", LongType()),
    ("label", StringType()),
    ("top_container_id", LongType()),
    ("container_type_id", LongType()),
)
SPECIMEN_POSITION = _schema(
    ("id", LongType()),
    ("specimen_id", LongType()),
    ("container_id", LongType()),
    ("row", IntegerType()),
    ("col", IntegerType()),
    ("position_string", StringType()),
)
DISPATCH_SPECIMEN = _schema(
    ("id", LongType()),
    ("dispatch_id", LongType()),
    ("specimen_id", LongType()),
    ("state", IntegerType()),
)
REQUEST_LINE = _schema(
    ("line_id", LongType()),
    ("batch_id", LongType()),
    ("kind", StringType()),
    ("key_text", StringType()),
    ("date_text", StringType()),
    ("count_text", StringType()),
)

DISPATCH = _schema(("id", LongType()), ("packed_at", TimestampNTZType()), ("waybill", StringType()))


def _changes(table: StructType) -> StructType:
    return StructType([*_schema(("change_id", LongType()), ("op", StringType())).fields, *table.fields])


# Every source table of a snapshot, by table name.
SOURCE_TABLES: dict[str, StructType] = {
    "specimen": SPECIMEN,
    "specimen_type": SPECIMEN_TYPE,
    "study": STUDY,
    "center": CENTER,
    "container_type": CONTAINER_TYPE,
    "collection_event": COLLECTION_EVENT,
    "patient": PATIENT,
    "event_attr": EVENT_ATTR,
    "container": CONTAINER,
    "specimen_position": SPECIMEN_POSITION,
    "dispatch_specimen": DISPATCH_SPECIMEN,
    "request_line": REQUEST_LINE,
}

# All tables a snapshot folder may hold: the source tables, shipments, and later changes of two tables.
TABLES: dict[str, StructType] = SOURCE_TABLES | {
    "dispatch": DISPATCH,
    "specimen_change": _changes(SPECIMEN),
    "specimen_position_change": _changes(SPECIMEN_POSITION),
}

# The flat export table; column names are case-sensitive.
EXPORT = _schema(
    ("id", LongType()),
    ("INVENTORY_ID", StringType()),
    ("SPECIMEN_TYPE", StringType()),
    ("SINVENTORY_ID", StringType()),
    ("STUDY", StringType()),
    ("PNUMBER", StringType()),
    ("VNUMBER", IntegerType()),
    ("DATE_DRAWN", TimestampNTZType()),
    ("CREATED_AT", TimestampNTZType()),
    ("CENTER", StringType()),
    ("POS_LABEL", StringType()),
    ("QUANTITY", QUANTITY),
    ("TOP_CONTAINER", StringType()),
    ("COMMENT", StringType()),
)

# A parsed serum or plasma request.
PULL_REQUEST = _schema(
    ("request_id", LongType()),
    ("batch_id", LongType()),
    ("kind", StringType()),
    ("pnumber", StringType()),
    ("date_text", StringType()),
    ("request_date", DateType()),
    ("quota", IntegerType()),
)


def ddl(schema: StructType) -> str:
    """Column list of a schema in SQL DDL form, names quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
