"""Reading tables and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root, run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores after it while one of ``columns`` has that name."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name`` that tells its rows apart, the same at every read.

    It is a row's file and place in the file. Numbers that follow the partitions would change when
    executors come or go, because Spark cuts files by the number of cores. A table that isn't read
    from files is written to the shared checkpoint folder first.
    """
    try:
        at = df.metadataColumn("_metadata")
        return df.select("*", F.struct(F.xxhash64(at.file_path).alias("file"), at.row_index.alias("row")).alias(name))
    except AnalysisException:
        path = run_folder(checkpoint_root(df.sparkSession), "numbered")
        df.write.parquet(path)
        return numbered(df.sparkSession.read.parquet(path), name)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation of what came before.
    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark removes them after use.
    """
    checkpoint_root(df.sparkSession)  # names a folder where the session has none
    return df.checkpoint()
