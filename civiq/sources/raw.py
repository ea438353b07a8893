"""Readers for the raw inputs: enrollment lines, grievance records, list pages, categories.

Every reader selects the declared columns by name, so the Parquet scan reads only those
columns and later filters push down into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from civiq.operators.joins import materialize
from civiq.sources.csv import read_csv_by_name
from civiq.sources.json import read_json

ENROLLMENT_RAW_SCHEMA = StructType([
    StructField("year", IntegerType()), StructField("district", StringType()),
    StructField("institute_name", StringType()), StructField("program", StringType()),
    StructField("gender", StringType()), StructField("enrolled", StringType()),
    StructField("extract_week", DateType())])
GRIEVANCE_RAW_SCHEMA = StructType([
    StructField("district_name", StringType()), StructField("submission_date", StringType()),
    StructField("grievance_text", StringType()), StructField("submitted_by", StringType()),
    StructField("resolved", StringType()), StructField("received_at", TimestampType())])
PAGE_COLUMNS = ("page_id", "url", "fetched_at", "html")
CATEGORY_COLUMNS = ("text", "category")
# The raw inputs behind the two facts.
FACT_INPUTS = ("enrollment", "grievance")


def read_parquet_table(spark: SparkSession, folder: str, name: str,
                       columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, keeping ``columns`` when given."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs of one load; those that a job does not use are None."""

    enrollment: DataFrame | None
    grievance: DataFrame | None
    pages: DataFrame
    categories: DataFrame | None


def spread_if_underpartitioned(df: DataFrame) -> DataFrame:
    """Spread ``df`` round-robin over every core when its scan has fewer partitions than cores.

    Per-row cleaning (date patterns, number coercion) is CPU work; a raw table delivered as a
    few unsplittable files would otherwise run it in a few tasks. Inputs that already come
    in at least as many partitions as there are cores are returned unchanged, so large
    inputs are never shuffled for this.
    """
    cores = int(df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_enrollment_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw enrollment lines (one row per weekly extract line)."""
    return spread_if_underpartitioned(
        read_parquet_table(spark, folder, "enrollment_raw", tuple(ENROLLMENT_RAW_SCHEMA.names)))


def read_grievance_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw grievance records as exported, with their arrival time."""
    return spread_if_underpartitioned(
        read_parquet_table(spark, folder, "grievance_raw", tuple(GRIEVANCE_RAW_SCHEMA.names)))


def read_district_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched HTML pages that publish district lists."""
    return read_parquet_table(spark, folder, "district_pages", PAGE_COLUMNS)


def read_grievance_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The exact grievance sentence to category mapping."""
    return read_parquet_table(spark, folder, "grievance_categories", CATEGORY_COLUMNS)


def read_raw_inputs(spark: SparkSession, folder: str, uses: tuple[str, ...] = FACT_INPUTS) -> RawInputs:
    """The raw inputs from one folder of Parquet tables; only tables that the facts in ``uses`` need."""
    return RawInputs(
        enrollment=read_enrollment_raw(spark, folder) if "enrollment" in uses else None,
        grievance=read_grievance_raw(spark, folder) if "grievance" in uses else None,
        pages=read_district_pages(spark, folder),
        categories=read_grievance_categories(spark, folder) if "grievance" in uses else None,
    )


def read_raw_files(spark: SparkSession, folder: str, enrollment_csv: str, grievance_json: str,
                   json_lines: bool = False) -> RawInputs:
    """The raw inputs as they are exported: enrollment lines in CSV files, grievance records in JSON.

    CSV columns bind by header name, whatever their order in a file. JSON files hold one array each,
    or one object a line with ``json_lines``. List pages and categories come from the Parquet tables
    in ``folder``. Both files are parsed once into stored tables, which all later steps read.
    """
    lines = read_csv_by_name(spark, enrollment_csv, ENROLLMENT_RAW_SCHEMA)
    records = read_json(spark, grievance_json, GRIEVANCE_RAW_SCHEMA, whole_documents=not json_lines)
    return RawInputs(
        enrollment=spread_if_underpartitioned(materialize(lines, "enrollment-lines")),
        grievance=spread_if_underpartitioned(materialize(records, "grievance-records")),
        pages=read_district_pages(spark, folder),
        categories=read_grievance_categories(spark, folder))
