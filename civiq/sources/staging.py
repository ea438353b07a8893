"""Loading a folder of staged CSV files into stored tables named by file stem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiq.sources.csv import read_csv_by_position
from civiq.sources.store import TableStore


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)
                  if not s.getPath().getName().startswith(("_", ".")))


def load_csv_folder(spark: SparkSession, folder: str, store: TableStore,
                    schemas: dict[str, StructType]) -> DataFrame:
    """Load every CSV entry of ``folder`` into the stored table named by its stem.

    Columns bind by position to the table's declared schema, so ids stay zero-padded text.
    Returns (table_name, row_count) of each loaded table.
    """
    parts = []
    for entry in list_entries(spark, folder):
        name = entry.split(".", 1)[0]
        if name not in schemas:
            raise ValueError(f"no declared schema for staged table {name!r}")
        store.write(name, read_csv_by_position(spark, f"{folder.rstrip('/')}/{entry}", schemas[name]))
        parts.append(store.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
