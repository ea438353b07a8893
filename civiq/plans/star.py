"""The star schema: build the four tables, check keys, store them, validate and report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiq.operators.joins import materialize
from civiq.operators.quality import key_violations, orphans, schema_report
from civiq.plans import facts, reports
from civiq.plans.districts import DistrictMatcher
from civiq.plans.schemas import (ENROLLMENTS_SCHEMA, GRIEVANCES_SCHEMA, PARTITION_COLUMNS,
                                 PRIMARY_KEYS, STORED_SCHEMAS)
from civiq.sources.raw import RawInputs
from civiq.sources.store import TableStore

TABLE_ORDER = ("districts", "institutes", "enrollments", "grievances")


class KeyViolationError(RuntimeError):
    """A stored table would hold a repeated primary key."""


class SchemaMismatchError(RuntimeError):
    """A stored table does not have its declared columns and types."""


@dataclass
class StarTables:
    """The four clean tables (checkpointed) and the grievance rows set aside for bad dates."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame


def conform(name: str, df: DataFrame, flags: tuple[str, ...] = ()) -> DataFrame:
    """Cast and order a table's columns to its declared schema; ``flags`` are kept after them."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_SCHEMAS[name].fields], *flags)


def build_star_tables(raw: RawInputs, matcher: DistrictMatcher | None = None,
                      flags: tuple[str, ...] = ()) -> StarTables:
    """Clean both inputs and derive the dimensions.

    The facts are checkpointed once, so the key checks, the orphan report and the writes
    read them instead of re-running the cleaning. ``flags`` names boolean columns of both raw
    tables that the facts keep: true for a row if they are true for any of its raw rows.
    """
    matcher = matcher or facts.build_matcher(raw)
    core = materialize(facts.enrollment_core(raw.enrollment, matcher, flags))
    institutes = materialize(facts.institute_dimension(core))
    enrollments = materialize(facts.attach_institute_ids(core, institutes, flags))
    grievances = materialize(facts.clean_grievances(raw.grievance, raw.categories, matcher, flags=flags))
    tables = {
        "districts": matcher.dictionary.select("did", "name"),
        "institutes": institutes,
        "enrollments": enrollments,
        "grievances": grievances,
    }
    kept = {"enrollments": flags, "grievances": flags}
    return StarTables({k: conform(k, v, kept.get(k, ())) for k, v in tables.items()},
                      facts.quarantined_dates(raw.grievance.drop(*flags)))


def check_primary_keys(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`KeyViolationError` if any table repeats its primary key."""
    bad = [name for name, df in tables.items()
           if not key_violations(df, PRIMARY_KEYS[name]).isEmpty()]
    if bad:
        raise KeyViolationError(f"repeated primary keys in: {', '.join(bad)}")


def orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact ids absent from their dimension (reported, never fatal)."""
    e, g = tables["enrollments"], tables["grievances"]
    return (orphans(e, "did", tables["districts"], "did", "enrollments")
            .unionByName(orphans(e, "iid", tables["institutes"], "iid", "enrollments"))
            .unionByName(orphans(g, "did", tables["districts"], "did", "grievances")))


def refresh_tables(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Replace each stored table completely (facts partitioned by year) and read them back.

    Returns (table_name, row_count) from the tables as stored.
    """
    for name in TABLE_ORDER:
        store.write(name, conform(name, tables[name]), PARTITION_COLUMNS.get(name, ()))
    return stored_counts(store, TABLE_ORDER)


def stored_counts(store: TableStore, names) -> DataFrame:
    """(table_name, row_count) of stored tables; each count reads only Parquet metadata."""
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_check(store: TableStore) -> DataFrame:
    """One row per declared or stored column of the four tables, with an ok flag."""
    spark = store.spark
    parts = []
    for name in TABLE_ORDER:
        stored = store.read(name)
        declared = STORED_SCHEMAS[name]
        # The Parquet layout appends partition columns last; put each back at its declared
        # position, keeping every other column where it is stored.
        partition = PARTITION_COLUMNS.get(name, ())
        fields = [f for f in stored.schema.fields if f.name not in partition]
        for column in partition:
            if column in stored.columns and column in declared.fieldNames():
                fields.insert(declared.fieldNames().index(column), stored.schema[column])
        parts.append(schema_report(spark, name, declared, StructType(fields)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_schema_build(raw: RawInputs, store: TableStore,
                      matcher: DistrictMatcher | None = None) -> DataFrame:
    """Full refresh of the four stored tables with key checks.

    Repeated primary keys fail the job before anything is written; unparseable grievance
    dates are written aside; foreign-key orphans are written as a report table; after the
    load, the stored schemas are validated. Returns (table_name, row_count).
    """
    return load_star(build_star_tables(raw, matcher), store)


def load_star(star: StarTables, store: TableStore) -> DataFrame:
    """Check, store and validate built tables; see :func:`star_schema_build`."""
    check_primary_keys(star.tables)
    store.write("grievance_quarantine", star.quarantine)
    store.write("fk_orphans", orphan_report(star.tables))
    counts = materialize(refresh_tables(store, star.tables))
    if not schema_check(store).where(~F.col("ok")).isEmpty():
        raise SchemaMismatchError("stored tables do not match their declared schemas")
    return counts


def stored_totals(store: TableStore) -> DataFrame:
    """(table_name, year, row_count, matched, total) of the four tables as stored.

    Facts have a row per year: how many rows have a listed district, and the sum of their measure.
    Dimensions have one row each with the count alone.
    """
    def fact(name: str, measure: str) -> DataFrame:
        return (store.read(name, STORED_SCHEMAS[name]).groupBy("year")
                .agg(F.count(F.lit(1)).alias("row_count"), F.count("did").alias("matched"),
                     F.sum(measure).cast("double").alias("total"))
                .select(F.lit(name).alias("table_name"), "year", "row_count", "matched", "total"))

    facts_stored = fact("enrollments", "enrolled").unionByName(fact("grievances", "resolved"))
    return facts_stored.unionByName(stored_counts(store, ("districts", "institutes")), allowMissingColumns=True)


def write_ordered(store: TableStore, name: str, report: DataFrame) -> None:
    """Store a sorted report so that reading it back returns its order.

    A report is an aggregate (years, districts and programs at most), so one task can sort it whole:
    its rows are brought together first and sorted there, into one file.
    """
    store.write(name, report.repartition(1).sortWithinPartitions(*reports.report_order(name)))


def write_reports(store: TableStore) -> DataFrame:
    """Compute the six reports from the stored facts and store each; (report, row_count)."""
    e = store.read("enrollments", ENROLLMENTS_SCHEMA)
    g = store.read("grievances", GRIEVANCES_SCHEMA)
    built = reports.report_set(e, g)
    for name, df in built.items():
        if name in reports.ORDERED_REPORTS:
            write_ordered(store, name, df)
        else:
            store.write(name, df)
    return stored_counts(store, reports.REPORT_NAMES)\
        .withColumnRenamed("table_name", "report")
