"""Stored tables: typed Parquet tables under one root folder, replaced on each refresh."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


class TableStore:
    """A folder of named Parquet tables (``{root}/{name}``).

    Writes replace the whole table; facts are partitioned by year so a year slice prunes
    files. Reads bind columns by name and return them in the declared order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Folder of the table ``name``."""
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
              mode: str = "overwrite") -> None:
        """Write ``df`` as table ``name``, replacing it unless another ``mode`` is given."""
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read table ``name``; with ``schema``, its columns by name, cast, in declared order."""
        df = self.spark.read.parquet(self.path(name))
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df


# Label of a batch that holds the rows of several earlier ones.
JOINED = "joined"


class BatchTable:
    """A stored table kept as a series of batches, which readers combine by key.

    Every batch has a number, a label and a folder of its own, and counts only once Spark's
    success marker is in that folder. Adding a batch costs no more than the batch. A stop at any
    moment leaves the earlier batches as they were, and writing the unfinished batch again
    replaces only its own folder.
    """

    def __init__(self, store: TableStore, name: str, schema: StructType):
        self.store = store
        self.name = name
        self.schema = schema

    def _folder(self, number: int | str, label: str) -> str:
        return f"{self.store.path(self.name)}/batch={number}/label={label}"

    def complete(self) -> dict[tuple[int, str], str]:
        """Folders of the complete batches by (number, label), from file-system metadata."""
        context = self.store.spark.sparkContext
        marker = context._jvm.org.apache.hadoop.fs.Path(self._folder("*", "*") + "/_SUCCESS")
        found = marker.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marker)
        folders = {}
        for status in found or ():
            folder = status.getPath().getParent()
            number = int(folder.getParent().getName().removeprefix("batch="))
            label = folder.getName().removeprefix("label=")
            folders[number, label] = self._folder(number, label)
        return folders

    def write(self, number: int, label: str, df: DataFrame) -> None:
        """Store ``df`` as the batch ``number``, replacing what an earlier attempt left of it."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(number, label))

    def write_joined(self, source: BatchTable, df: DataFrame) -> None:
        """Store ``df``, the rows of all batches of ``source`` joined, as this table's first batch.

        It takes the number of the last batch it replaces, and their labels are kept beside the table.
        """
        labels = [(label,) for label in sorted(source.labels())]
        self.store.write(f"{self.name}_joined", self.store.spark.createDataFrame(labels, "label string"))
        self.write(max((number for number, _ in source.complete()), default=0), JOINED, df)

    def labels(self) -> set[str]:
        """Labels of all complete batches, with those of batches that were joined into one."""
        labels = {label for _, label in self.complete()}
        if JOINED in labels:
            labels |= {r.label for r in self.store.read(f"{self.name}_joined").collect()}
        return labels - {JOINED}

    def read(self) -> DataFrame:
        """Rows of all complete batches with their batch number in ``batch``; none before the first one."""
        schema = StructType([*self.schema.fields, StructField("batch", IntegerType())])
        folders = sorted(self.complete().values())
        if not folders:
            return self.store.spark.createDataFrame([], schema)
        return (self.store.spark.read.schema(schema).option("basePath", self.store.path(self.name))
                .parquet(*folders).select(*schema.fieldNames()))


RUN_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


class TableSet:
    """Stored tables that are replaced together, so readers see one run's tables and never a mixture.

    The folder has two places for a set of tables. A run fills the place that is not in use; when all
    of its tables are stored, a record in the table ``runs`` puts them into force. A run that fails or
    stops before that leaves the earlier tables as they were, and the next run overwrites its remains.
    """

    PLACES = ("first", "second")

    def __init__(self, spark: SparkSession, root: str):
        self.root = TableStore(spark, root)
        self.runs = BatchTable(self.root, "runs", RUN_SCHEMA)

    def _latest(self) -> tuple[int, str]:
        return max(self.runs.complete(), default=(0, self.PLACES[1]))

    def current(self) -> TableStore:
        """The tables of the latest complete run; raises ``LookupError`` before the first one."""
        number, place = self._latest()
        if not number:
            raise LookupError(f"no complete set of tables in {self.root.root}")
        return TableStore(self.root.spark, self.root.path(place))

    def replace(self, load: Callable[[TableStore], DataFrame]) -> TableStore:
        """Let ``load`` store a new set of tables and put it into force.

        ``load`` gets the place to fill and returns (table_name, row_count), which is kept as the
        run's record. If it raises, nothing changes for readers.
        """
        number, place = self._latest()
        free = self.PLACES[1 - self.PLACES.index(place)]
        counts = load(TableStore(self.root.spark, self.root.path(free)))
        self.runs.write(number + 1, free, counts)
        return self.current()
