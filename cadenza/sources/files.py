"""CSV exports in and out, zipped CSV archives, and Parquet table layers.

CSV written here reads back to the same rows: quotes are escaped by doubling, white space is
never trimmed, a NULL is an empty unquoted field and empty text is a quoted empty field.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: CSV dialect shared by writer and reader.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: On reading, only an unquoted empty field is NULL; this marker never occurs in the data.
_NO_NULL_TOKEN = "\u0000"


def all_text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8"
) -> DataFrame:
    """Read every CSV file at ``path`` with a header, an explicit schema and embedded newlines."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("encoding", encoding)
        .option("nullValue", _NO_NULL_TOKEN)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_catalogue_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The track catalogue export: UTF-8 CSV with a header."""
    return read_csv(spark, path, schema, "UTF-8")


def in_file_order(exported: DataFrame) -> DataFrame:
    """``exported``, just read from files, with ``file_order``: file name, place in it, then line.

    For exports without row numbers. File names must sort in export order.
    """
    at = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    return exported.select("*", at.alias("file_order"))


def read_chart_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The chart export: Latin-1 CSV with a header."""
    return read_csv(spark, path, schema, "ISO-8859-1")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV at ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_marts_csv(marts: dict[str, DataFrame], root: str) -> list[str]:
    """Write each non-empty mart to ``<root>/mart_<name>``; an empty mart keeps its old output."""
    written = []
    for name, mart in marts.items():
        if mart.isEmpty():
            continue
        write_csv(mart, f"{root}/mart_{name}")
        written.append(name)
    return written


# ----------------------------------------------------------------------------------------------
# zipped CSV archives


def _archive_rows(names: list[str]):
    """mapInPandas function: unpack every CSV member of each archive into text rows."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for blob in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(blob)) as archive:
                    for member in archive.namelist():
                        if not member.lower().endswith(".csv"):
                            continue
                        with archive.open(member) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                            reader = csv.reader(text)
                            header = next(reader, None)
                            if header is None:
                                continue
                            rows = [
                                [None if v == "" else v for v in row]
                                for row in reader
                                if row
                            ]
                            frame = pd.DataFrame(rows, columns=header, dtype=object)
                            yield frame.reindex(columns=names)

    return unpack


def read_zipped_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read every CSV member of every ``.zip`` archive in ``folder`` as one table.

    Each archive is one task (``binaryFile`` keeps a file whole), so archives are unpacked in
    parallel; members are parsed with the standard CSV dialect, values kept as text and cast to
    ``schema`` afterwards. An empty field reads as NULL.
    """
    names = schema.fieldNames()
    text_schema = all_text_schema(names)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(folder)
        .select("content")
    )
    rows = archives.mapInPandas(_archive_rows(names), text_schema)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_zipped_csv_members(pdf: pd.DataFrame, path: str, members: int) -> None:
    """Write a pandas frame as one zip archive of ``members`` CSV files (used to stage test
    inputs and for hand-offs to systems that expect zipped exports)."""
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as archive:
        for i, part in enumerate(_split(pdf, members)):
            buf = io.StringIO()
            part.to_csv(buf, index=False, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
            archive.writestr(f"part-{i:03d}.csv", buf.getvalue())


def _split(pdf: pd.DataFrame, parts: int):
    n = len(pdf)
    step = max(1, -(-n // max(parts, 1)))
    for start in range(0, max(n, 1), step):
        yield pdf.iloc[start : start + step]


# ----------------------------------------------------------------------------------------------
# Parquet table layers


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path``.

    A partitioned table is clustered by its partition columns first, so that small partitions get
    one file, while adaptive execution shares a large one out to several tasks.
    """
    if partition_by:
        (
            df.hint("rebalance", *partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_by)
            .parquet(path)
        )
    else:
        df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _folder(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds files of a table. Only a missing path means no; storage faults raise."""
    store, at = _folder(spark, path)
    return store.exists(at) and any(not f.getPath().getName().startswith(("_", ".")) for f in store.listStatus(at))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none where it is missing."""
    store, at = _folder(spark, path)
    return sorted(f.getPath().getName() for f in store.listStatus(at) if f.isDirectory()) if store.exists(at) else []


def stream_source(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """(folder, file pattern) from which to stream a table kept as one file or as a folder of parts."""
    store, at = _folder(spark, f"{folder.rstrip('/')}/{table}.parquet")
    if store.exists(at) and store.getFileStatus(at).isDirectory():
        return at.toString(), "*.parquet"
    return folder, f"{table}.parquet"
