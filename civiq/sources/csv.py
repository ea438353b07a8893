"""CSV staging: header line, no index column, exact round trip of strings, nulls and ids.

Writing keeps leading and trailing spaces, quotes fields that hold commas, quotes or line
breaks (quotes doubled), writes empty strings as a quoted ``""`` and nulls as empty fields.
Reading with the same options gives back the same values: quoted empty fields stay empty
strings and only unquoted empty fields become null.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from csv import reader
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civiq.functions.text import NULL_TOKENS, null_if_token

# Rows in one file: some 20 MB of enrollment lines.
ROWS_PER_FILE = 250_000
# Files whose header lines are read at the same time.
HEADER_READERS = 16
_TIMESTAMP_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TIMESTAMP_NTZ, "dateFormat": "yyyy-MM-dd",
}
# A null marker that never occurs in data: unquoted empty fields map to it and so to null,
# while a quoted "" stays an empty string.
_NO_NULL_TOKEN = "\u0000"
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NO_NULL_TOKEN, "emptyValue": "",
    "timestampNTZFormat": _TIMESTAMP_NTZ, "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV files with a header. Mode 'ignore' skips the write if ``path`` exists.

    Fields may hold line breaks, so a reader has to parse a file in one task. A larger table therefore
    gives more files, not larger ones.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv_by_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files binding columns by position to ``schema`` (the header line is skipped)."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files under ``path`` by their header line.

    Only the first bytes of each file are read, several files at a time; their rows are not touched.
    Hidden and empty files are left out.
    """
    context = spark.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(conf)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    files, listing = [], fs.listFiles(folder, True)
    while listing.hasNext():
        file = listing.next().getPath()
        if not file.getName().startswith(("_", ".")):
            files.append(file)

    def header(file) -> str | None:
        stream, codec = fs.open(file), codecs.getCodec(file)
        try:
            text = codec.createInputStream(stream) if codec else stream
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        finally:
            stream.close()

    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, line in zip(files, pool.map(header, files)):
            if line is not None:
                groups.setdefault(line, []).append(file.toString())
    return groups


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType,
                     null_tokens: tuple[str, ...] | None = NULL_TOKENS) -> DataFrame:
    """Read CSV files binding columns by header name to the declared ``schema``.

    Files may order their columns differently: those with the same header are read together.
    Every field is read as text (no inference), values equal to a missing-value token become
    null, then each declared column is cast to its declared type, in declared order.
    """
    groups = files_by_header(spark, path)
    if not groups:
        return spark.createDataFrame([], schema)
    parts = []
    for header, files in groups.items():
        names = next(reader([header.removeprefix("\ufeff")]))
        as_text = StructType([StructField(n, StringType(), True) for n in names])
        df = spark.read.schema(as_text).options(**READ_OPTIONS).csv(path if len(groups) == 1 else files)
        parts.append(_typed(df, schema, null_tokens))
    return reduce(DataFrame.unionByName, parts)


def _typed(df: DataFrame, schema: StructType, null_tokens: tuple[str, ...] | None) -> DataFrame:
    cols = []
    for field in schema.fields:
        value = F.col(field.name)
        if null_tokens is not None:
            value = null_if_token(value, null_tokens)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
