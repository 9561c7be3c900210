"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from spinney.runtime import make_scratch_path

_SUCCESS_MARKER = "_SUCCESS"
_HIDDEN_PATH_PATTERN = re.compile(
    r"/(\.[^/]*|_(?!(common_)?metadata)[^/=]*|[^/]*\._COPYING_)\Z"
)
# Name prefixes of data files, partition directories and uncommitted writes.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|_temporary|\.spark-staging")


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsc.hadoopConfiguration()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under ``folder`` recursively, including hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def count_input_files(frame: DataFrame) -> int:
    """Count the input files of ``frame`` without transferring their names to Python."""
    return len(frame._jdf.inputFiles())


def read_row_group_sizes(spark: SparkSession, path: str) -> list[int]:
    """Read the row count of each row group from a Parquet file's footer."""
    _, hadoop_path = _get_fs_and_path(spark, path)
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        _get_hadoop_conf(spark), hadoop_path
    )
    try:
        row_groups = reader.getRowGroups()
        return [row_groups.get(i).getRowCount() for i in range(row_groups.size())]
    finally:
        reader.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the path of every file at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        yield from (
            iter_files(spark, entry_path) if status.isDirectory() else [entry_path]
        )


def iter_hidden_entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the files and directories under ``folder`` that Spark's readers skip as hidden."""

    def glob_status(pattern: str) -> JavaObject:
        fs, hadoop_path = _get_fs_and_path(spark, pattern)
        return fs.globStatus(hadoop_path)

    parent_glob = escape_glob(qualify_path(spark, folder))
    while glob_status(f"{parent_glob}/*"):
        candidate_paths = (
            status.getPath().toString()
            for status in glob_status(f"{parent_glob}/{{[._]*,*._COPYING_}}")
        )
        yield from filter(_HIDDEN_PATH_PATTERN.search, candidate_paths)
        parent_glob += "/*"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        _get_hadoop_conf(spark),
    )


def compute_listing_digest(spark: SparkSession, path: str) -> int:
    """Hash the name, size and modification time of every file matched by ``path``, for change detection."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.selectExpr(
        "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    ).first()[0]


def require_safe_outputs(
    spark: SparkSession, input_paths: Sequence[str], output_paths: Sequence[str]
) -> None:
    """Raise ValueError if overwriting an output path would delete anything other than previous output.

    An output must not equal, contain or be inside an input or another output, and may only contain Spark output.
    """
    qualified_paths = [
        qualify_path(spark, path).rstrip("/") + "/"
        for path in (*output_paths, *input_paths)
    ]
    for i, output_path in enumerate(qualified_paths[: len(output_paths)]):
        for other_path in qualified_paths[i + 1 :]:
            if output_path.startswith(other_path) or other_path.startswith(output_path):
                raise ValueError(
                    f"inputs and outputs must not overlap: {output_path} and {other_path}"
                )
    for output_path in output_paths:
        for name in (
            []
            if is_write_complete(spark, output_path)
            else list_names(spark, output_path)
        ):
            if not _SPARK_OUTPUT_PATTERN.match(name):
                raise ValueError(
                    f"{output_path} is not an earlier output and will not be replaced: it holds {name}"
                )


def write_small_text(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a job's log or summary as a single text file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write("".join(f"{line}\n" for line in lines).encode())
    finally:
        stream.close()


def write_parquet(
    frame: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting previous output, and return a DataFrame that reads it back."""
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .selectExpr(*frame.columns)
    )


def format_partition_name(spark: SparkSession, column: str, value: str) -> str:
    """Return Spark's partition directory name for the given column and value."""
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(
        column, value
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker left by a completed `write_parquet`."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories that the caller created during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Create a staging directory for intermediate tables and delete it when the ``with`` block exits."""
    path = make_scratch_path(spark, "staging")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        remove_own_folder(spark, path)
