"""Table access: Parquet tables by name, raw CSV survey files, partitioned writes."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import preset


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv_survey(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headed survey CSV files with every cell as text.

    Files are grouped by their header and each group is read with its own, so extra
    or reordered columns do no harm.
    ``source_file`` is the file each row came from, which carries the survey
    wave; ``record_id`` is a stable hash of the file and the row's cells, for
    files that carry no record key of their own.
    """
    files = spark.read.text(paths).inputFiles()
    headers: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        headers.setdefault(tuple(spark.read.option("header", True).csv(file).columns), []).append(file)
    parts = [_csv_cells(spark.read.option("header", True).csv(same)) for same in headers.values()]
    return functools.reduce(DataFrame.unionByName, parts)


def _csv_cells(raw: DataFrame) -> DataFrame:
    """Key, source and measures of files that share one header."""
    present = set(raw.columns)
    cells = [
        (F.col(c) if c in present else F.lit(None).cast("string")).alias(c)
        for c in preset.RAW_MEASURES
    ]
    file_col = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(file_col, *[F.col(c) for c in sorted(raw.columns)]).alias("record_id"),
        file_col.alias("source_file"),
        *cells,
    )


#: Setting that names the number of partitions raw tables are spread over after reading.
INPUT_PARTITIONS = "spark.riskloom.inputPartitions"


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread rows over as many partitions as ``INPUT_PARTITIONS`` names; unset, the scan stays as it is.

    Of use where a table is stored in a few large row groups, each read by one task.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions), key) if partitions else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; any other failure to look is raised."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by the given columns, replacing only the partitions present."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )
