"""Declared schemas and keys of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


DISTRICTS_SCHEMA = _schema(("did", StringType()), ("name", StringType()))
INSTITUTES_SCHEMA = _schema(("iid", StringType()), ("name", StringType()))
ENROLLMENTS_SCHEMA = _schema(
    ("year", IntegerType()), ("district", StringType()), ("institute_name", StringType()),
    ("program", StringType()), ("gender", StringType()), ("enrolled", DoubleType()),
    ("did", StringType()), ("iid", StringType()))
GRIEVANCES_SCHEMA = _schema(
    ("district_name", StringType()), ("submission_date", TimestampNTZType()),
    ("grievance_text", StringType()), ("submitted_by", StringType()), ("year", IntegerType()),
    ("resolved", DoubleType()), ("did", StringType()), ("category", StringType()))

STORED_SCHEMAS = {
    "districts": DISTRICTS_SCHEMA,
    "institutes": INSTITUTES_SCHEMA,
    "enrollments": ENROLLMENTS_SCHEMA,
    "grievances": GRIEVANCES_SCHEMA,
}
# Primary keys of the stored tables.
PRIMARY_KEYS = {
    "districts": ("did",),
    "institutes": ("iid",),
    "enrollments": ("year", "district", "institute_name", "program", "gender"),
    "grievances": ("district_name", "submission_date", "grievance_text", "submitted_by"),
}
# Facts are partitioned by year; dimensions are not partitioned.
PARTITION_COLUMNS = {"enrollments": ("year",), "grievances": ("year",)}

ENROLLMENT_KEYS = PRIMARY_KEYS["enrollments"]
GRIEVANCE_KEYS = PRIMARY_KEYS["grievances"]
