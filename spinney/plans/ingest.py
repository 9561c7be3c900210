"""Ingest raw CSV files into train and test tables, and run data quality checks on them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from spinney.functions.lookups import array_literal
from spinney.functions.numbers import sum_columns
from spinney.functions.records import Emit, format_record
from spinney.operators.csv_rows import (
    expand_feature_columns,
    parse_lines,
    rejected_lines,
    count_lines_by_run,
    select_valid_rows,
    rank_valid_rows_by_run,
)
from spinney.operators.joins import join_lookup
from spinney.operators.ordering import (
    RANGE_COLUMN,
    RowNumbering,
    RangePartitioning,
    with_running_totals,
)
from spinney.runtime import cached, checkpoint, run_concurrently, make_scratch_path
from spinney.sources.files import (
    format_partition_name,
    require_safe_outputs,
    write_parquet,
)
from spinney.sources.labelled import (
    build_feature_vector,
    is_usable,
    select_labelled_rows,
    read_rows,
)
from spinney.sources.tables import N_FEATURES, get_train_test_paths, spread, table_path
from spinney.sources.text_files import is_line_table, open_lines

DEFAULT_TEST_SIZE = 500_000

# A fixed row count, or a function that derives it from the number of available rows.
Size = int | Callable[[int], int]


def a_tenth(n_rows: int) -> int:
    return n_rows // 10


def elevenths(count: int) -> Callable[[int], int]:
    return lambda n_rows: n_rows * count // 11


def resolve_size(size: Size, n_rows: int) -> int:
    return size(n_rows) if callable(size) else size


class Subset(NamedTuple):
    """The first ``size`` rows, of which the last ``test_size`` are held out."""

    name: str
    size: Size
    test_size: Size = a_tenth

    def sides(self, n_rows: int) -> tuple[range, range]:
        """Return the train and test row index ranges for an input of ``n_rows`` rows."""
        size = resolve_size(self.size, n_rows)
        if size > n_rows:
            raise ValueError(
                f"subset {self.name} asks for {size} rows, but there are only {n_rows}"
            )
        test_size = resolve_size(self.test_size, size)
        if test_size < 0 or size < 0 or (test_size and test_size >= size):
            raise ValueError(
                f"a test size of {test_size} leaves no training row out of {size}"
            )
        return range(size - test_size), range(size - test_size, size)


class _CsvInput(NamedTuple):
    """Parsed CSV input: the valid row count, a function to select rows by ``row_idx`` range, and the rejected lines."""

    n_rows: int
    rows_at: Callable[[range], DataFrame]
    rejected: DataFrame


@contextmanager
def _open_csv_input(
    spark: SparkSession, input_path: str, n_features: int, emit: Emit
) -> Iterator[_CsvInput]:
    """Number the valid lines in file order and log rejection counts by reason."""

    def log_rejections(reason_counts: Iterable[tuple[str, int]]) -> None:
        for reason, count in sorted(reason_counts):
            emit(format_record("[convert]", rejected=count, reason=reason))

    with open_lines(spark, input_path) as lines_df:
        if not is_line_table(input_path):
            csv_input = _number_lines_without_shuffle(lines_df, n_features)
            log_rejections(csv_input.rejected.groupBy("reason").count().collect())
            yield csv_input
            return
        # Lines stored in a table are unordered and their numbers may have gaps, so a sort is required.
        with cached(parse_lines(spread(lines_df), n_features)) as parsed_df:
            ranges = RangePartitioning(lines_df, ["file_name", "line_no"])
            range_sizes, rejection_counts = {}, Counter()
            for range_no, reason, count in (
                ranges.assign(parsed_df)
                .groupBy(RANGE_COLUMN, "reason")
                .count()
                .collect()
            ):
                if reason is None:
                    range_sizes[range_no] = count
                else:
                    rejection_counts[reason] += count
            log_rejections(rejection_counts.items())
            numbering = RowNumbering(ranges, range_sizes)
            select_rows = partial(
                numbering.apply, select_valid_rows(parsed_df), "row_idx"
            )
            yield _CsvInput(numbering.n_rows, select_rows, rejected_lines(parsed_df))


def _number_lines_without_shuffle(lines_df: DataFrame, n_features: int) -> _CsvInput:
    """Number the lines of text files without caching or shuffling them.

    The first pass counts the valid lines in each run (consecutive lines read by one task) and retains the
    rejected lines. Later passes read the same runs and offset each by the cumulative count of preceding runs.
    """
    scan_df = checkpoint(count_lines_by_run(lines_df, n_features))
    runs_df = (
        scan_df.groupBy("file_name", "run")
        .agg(*sum_columns("n_valid"))
        .selectExpr("*", "0 AS whole")
    )
    runs_df = with_running_totals(
        checkpoint(runs_df), ["whole"], ["file_name", "run"], ["n_valid"]
    )
    runs_df = checkpoint(
        runs_df.selectExpr(
            "*", "running_n_valid - n_valid AS start", "running_n_valid AS stop"
        )
    )

    def select_rows(row_range: range) -> DataFrame:
        offsets_df = runs_df.where(
            f"start < {row_range.stop} AND stop > {row_range.start}"
        )
        pruned_df = lines_df.where(
            col("file_name").between(
                *offsets_df.selectExpr("min(file_name)", "max(file_name)").first()
            )
        )
        join_key = "struct(file_name, run) AS place"
        ranked_df = rank_valid_rows_by_run(pruned_df, n_features).selectExpr(
            "*", join_key
        )
        indexed_df = join_lookup(
            ranked_df,
            offsets_df.selectExpr(join_key, "start"),
            "place",
            salt_by="line_no",
        )
        indexed_df = indexed_df.selectExpr(
            "file_name", "line_no", "label", "features", "start + rank AS row_idx"
        )
        return indexed_df.where(
            f"row_idx >= {row_range.start} AND row_idx < {row_range.stop}"
        )

    return _CsvInput(
        runs_df.selectExpr("coalesce(max(stop), 0)").first()[0],
        select_rows,
        rejected_lines(scan_df),
    )


def run_conversion(
    spark: SparkSession,
    input_path: str,
    train_path: str,
    test_path: str,
    test_size: Size = DEFAULT_TEST_SIZE,
    quarantine_path: str | None = None,
    n_features: int = N_FEATURES,
    emit: Emit = print,
) -> tuple[DataFrame, DataFrame]:
    """Convert headerless CSV files to Parquet, holding out the last rows in file order.

    Both tables contain ``label`` and the features, plus ``row_id``, ``source_file`` and ``line_no`` for
    ordering and lineage. Malformed lines are counted by reason and written to ``quarantine_path``, if given.
    """
    require_safe_outputs(
        spark,
        [input_path],
        [path for path in (train_path, test_path, quarantine_path) if path],
    )
    with _open_csv_input(spark, input_path, n_features, emit) as csv_input:
        total = csv_input.n_rows
        n_test = resolve_size(test_size, total)
        n_train = total - n_test
        if not 0 < n_train <= total:
            raise ValueError(
                f"a test size of {n_test} is negative or leaves no training row out of {total}"
            )

        def write_split(row_range: range, path: str) -> DataFrame:
            return write_parquet(
                expand_feature_columns(csv_input.rows_at(row_range), n_features), path
            )

        writes = [
            partial(write_split, range(n_train), train_path),
            partial(write_split, range(n_train, total), test_path),
        ]
        if quarantine_path:
            writes.append(partial(write_parquet, csv_input.rejected, quarantine_path))
        train, test, *_ = run_concurrently(spark, *writes)
    emit(
        format_record("[convert]", totalRows=total, trainRows=n_train, testRows=n_test)
    )
    return train, test


def run_subsets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    subsets: Sequence[Subset],
    n_features: int = N_FEATURES,
    emit: Emit = print,
) -> DataFrame:
    """Write nested prefixes of the CSV rows in one pass, partitioned as ``subset=<name>/side=<train|test>``.

    A split with no rows is written as an empty table.
    """
    require_safe_outputs(spark, [input_path], [output_path])
    with _open_csv_input(spark, input_path, n_features, emit) as csv_input:
        test_ranges = {
            subset.name: subset.sides(csv_input.n_rows)[1] for subset in subsets
        }
        bounds = [
            {"subset": name, "train_stop": test.start, "stop": test.stop}
            for name, test in test_ranges.items()
        ]
        subsets_df = (
            csv_input.rows_at(range(max(test.stop for test in test_ranges.values())))
            .select(
                "*",
                inline(
                    array_literal(
                        bounds, "struct<subset string, train_stop bigint, stop bigint>"
                    )
                ),
            )
            .where("row_idx < stop")
            .selectExpr(
                "* EXCEPT (train_stop, stop)",
                "IF(row_idx < train_stop, 'train', 'test') AS side",
            )
        )
        output_df = write_parquet(
            expand_feature_columns(subsets_df, n_features),
            output_path,
            ["subset", "side"],
        )
    for name, test in test_ranges.items():
        for split in compress(("train", "test"), (not test.start, not test)):
            partition_path = f"{output_path}/{format_partition_name(spark, 'subset', name)}/side={split}"
            write_parquet(output_df.drop("subset", "side").limit(0), partition_path)
    return output_df


def run_validation(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Quarantine every CSV line that fails schema validation, along with its rejection reason."""
    require_safe_outputs(spark, [input_path], [quarantine_path])
    with open_lines(spark, input_path) as lines_df:
        return write_parquet(
            rejected_lines(parse_lines(spread(lines_df), n_features)), quarantine_path
        )


def _union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    split_dfs = (
        df.withColumn("side", lit(split))
        for split, df in (("train", train), ("test", test))
    )
    return reduce(DataFrame.unionByName, split_dfs)


def csv_to_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the CSV lines, number them in file order and assign the last tenth to the test split."""
    output_dir = make_scratch_path(spark, "converted")
    train, test = run_conversion(
        spark,
        table_path(sf_dir, "csv_lines"),
        *get_train_test_paths(output_dir),
        a_tenth,
    )
    return _union_train_test(train, test).select(
        expr("row_id AS row_idx"),
        expr("source_file AS file_name"),
        "line_no",
        "side",
        "label",
        build_feature_vector(),
    )


def scaling_subsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build subsets from the first 1/11, 3/11 and 6/11 of the CSV rows, holding out the last tenth of each."""
    subsets = [Subset(str(count), elevenths(count)) for count in (1, 3, 6)]
    subsets_df = run_subsets(
        spark,
        table_path(sf_dir, "csv_lines"),
        make_scratch_path(spark, "subsets"),
        subsets,
    )
    return subsets_df.selectExpr(
        "int(subset) AS elevenths",
        "row_id AS row_idx",
        "source_file AS file_name",
        "line_no",
        "side",
        "label",
    )


def csv_line_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the CSV lines that are blank, have the wrong field count or contain a non-numeric field."""
    return run_validation(
        spark, table_path(sf_dir, "csv_lines"), make_scratch_path(spark, "quarantine")
    ).drop("line")


def labelled_rows_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the usable train and test rows in the input format shared by all learners."""
    train, test = (
        select_labelled_rows(read_rows(spark, path))
        for path in get_train_test_paths(sf_dir)
    )
    return _union_train_test(train, test).select("side", "row_id", "label", "features")


def source_file_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, usable and positive rows per split and source file to verify a conversion."""
    train, test = (
        read_rows(spark, path).select(
            "row_id", "source_file", "label", is_usable().alias("usable")
        )
        for path in get_train_test_paths(sf_dir)
    )
    return (
        _union_train_test(train, test)
        .groupBy("side", expr("coalesce(source_file, '') AS source_file"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(usable) AS n_usable"),
            expr("count_if(usable AND label >= 1) AS n_positive"),
            expr("min(row_id) AS first_row_id"),
            expr("max(row_id) AS last_row_id"),
        )
    )
