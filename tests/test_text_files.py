"""Tests for jobs that read plain and gzip text files: CSV conversion and log summary."""

import gzip
import random
from urllib.parse import quote

import pandas as pd
import pytest

from spinney.designs import LARGE_TREE, MAJORITY_VOTE, Bagging
from spinney.operators.trees import fit_exact_trees
from spinney.plans import experiments, ingest
from spinney.runtime import session_settings
from spinney.sources.labelled import read_labelled, read_rows
from spinney.sources.tables import feature_names, get_train_test_paths, table_path
from tests import brute_force
from tests.compare import tokens


def write_text(path, lines):
    text = "".join(f"{line or ''}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(text) if path.suffix == ".gz" else text)


@pytest.fixture(scope="module")
def csv_lines(odd_tables):
    """Map each CSV file name to its lines. Names are URL-encoded so they are valid paths in any locale."""
    lines = pd.read_parquet(table_path(odd_tables, "csv_lines")).sort_values("line_no")
    return {
        quote(name, safe=" +"): list(group.line)
        for name, group in lines.groupby("file_name")
    }


@pytest.fixture(scope="module")
def csv_folder(csv_lines, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name, lines in csv_lines.items():
        write_text(folder / name, lines)
    return str(folder)


def test_every_line_is_converted_or_quarantined(spark, csv_folder, csv_lines, tmp_path):
    quarantine_path = str(tmp_path / "rejected")
    log = []
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": 9000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
    }
    with session_settings(spark, small_batch_conf):
        train, test = ingest.run_conversion(
            spark,
            csv_folder,
            *get_train_test_paths(tmp_path),
            20,
            quarantine_path,
            emit=log.append,
        )
    converted = sorted(train.collect()) + sorted(test.collect())
    rejected = spark.read.parquet(quarantine_path).collect()
    assert [row.row_id for row in converted] == list(range(158))
    assert converted == sorted(
        converted, key=lambda row: (row.source_file, row.line_no)
    )
    for row in converted:
        fields = csv_lines[row.source_file][row.line_no - 1].split(",")
        assert [row[name] for name in ["label", *feature_names()]] == list(
            map(float, fields)
        )
    assert all(
        row.line == (csv_lines[row.file_name][row.line_no - 1] or "")
        for row in rejected
    )
    assert len(converted) + len(rejected) == sum(map(len, csv_lines.values()))
    assert sum(int(tokens(line)[1]["rejected"]) for line in log[:-1]) == len(rejected)
    assert log[-1] == "[convert] totalRows=158 trainRows=138 testRows=20"


def test_conversion_splits_gzip_input_and_overwrites_previous_output(spark, tmp_path):
    source = tmp_path / "rows.csv.gz"
    paths = get_train_test_paths(tmp_path)
    for n_rows in (900, 400):
        write_text(source, (f"{i % 2},{i}" for i in range(n_rows)))
        train, test = ingest.run_conversion(
            spark, str(source), *paths, test_size=3, n_features=1
        )
    assert len(train.inputFiles()) > 1 and train.count() == 397
    assert sorted(test.select("source_file", "f1").collect()) == [
        ("rows.csv.gz", i) for i in (397, 398, 399)
    ]


@pytest.mark.parametrize("test_size", [158, ingest.DEFAULT_TEST_SIZE, -1])
def test_conversion_rejects_invalid_test_size_before_writing(
    spark, odd_tables, tmp_path, test_size
):
    source = table_path(odd_tables, "csv_lines")
    quarantine_path = str(tmp_path / "rejected")
    with pytest.raises(ValueError, match="no training row"):
        ingest.run_conversion(
            spark, source, *get_train_test_paths(tmp_path), test_size, quarantine_path
        )
    assert not list(tmp_path.iterdir())


def test_conversion_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        ingest.run_conversion(
            spark,
            str(tmp_path / "data/raw"),
            str(tmp_path / "data"),
            str(tmp_path / "test"),
        )


def test_validation_does_not_overwrite_folder_with_unrelated_files(
    spark, csv_folder, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="holds notes.txt"):
        ingest.run_validation(spark, csv_folder, str(tmp_path))


def test_each_subset_has_train_and_test_partitions(spark, csv_folder, tmp_path):
    subsets = [
        ingest.Subset("few", 10, 4),
        ingest.Subset("more", 50),
        ingest.Subset("9:0", 9),
    ]
    ingest.run_subsets(spark, csv_folder, str(tmp_path), subsets)
    expected = {
        "few/side=train": range(6),
        "few/side=test": range(6, 10),
        "more/side=test": range(45, 50),
    }
    expected |= {"9%3A0/side=train": range(9), "9%3A0/side=test": []}
    for folder, row_ids in expected.items():
        rows = read_rows(spark, f"{tmp_path}/subset={folder}").collect()
        assert sorted(row.row_id for row in rows) == list(row_ids)


def test_read_labelled_selects_columns_by_name_and_reports_missing_columns(
    spark, tmp_path
):
    for name, values in {"b.parquet": [3.0], "a.parquet": [1.0, 2.0]}.items():
        pd.DataFrame(
            {"f2": values, "note": "ignored", "label": 1.5, "f1": 7}
        ).to_parquet(tmp_path / name)
    df = read_labelled(spark, str(tmp_path), n_features=2)
    assert sorted(df.collect()) == [(i, 1, [7.0, i + 1.0]) for i in range(3)]
    with pytest.raises(ValueError, match="lacks the columns f3"):
        read_labelled(spark, str(tmp_path), n_features=3)


def test_restart_reuses_completed_conversion_and_reruns_incomplete_conversion(
    spark, csv_folder, tmp_path
):
    def run_experiment():
        log = []
        result = experiments.run_raw_experiment(
            spark, csv_folder, str(tmp_path), 40, 10, log.append, fit_exact_trees
        )
        return result.first(), any("reused" in line for line in log)

    result, reused = run_experiment()
    assert not reused and run_experiment() == (result, True)
    (tmp_path / "test_rows.parquet/_SUCCESS").unlink()
    assert run_experiment() == (result, False)

    train = brute_force.read_usable_rows(tmp_path)
    test = brute_force.read_usable_rows(tmp_path, "test_rows")
    trees = [
        brute_force.grow_tree(bag, LARGE_TREE)
        for bag in brute_force.bags(train, Bagging(10)).values()
    ]
    expected = brute_force.quality(trees, test, MAJORITY_VOTE)
    assert (result.n_train, result.n_test) == (len(train), len(test))
    assert (result.accuracy, result.auc) == pytest.approx(expected)


def test_conversion_reruns_when_input_or_test_size_changes(spark, csv_lines, tmp_path):
    source = tmp_path / "rows.csv"
    lines = sum(csv_lines.values(), [])

    def run_and_get_split_sizes(test_size):
        result = experiments.run_raw_experiment(
            spark, str(source), str(tmp_path / "work"), test_size
        ).first()
        assert result.n_test == len(
            brute_force.read_usable_rows(tmp_path / "work", "test_rows")
        )
        return tuple(
            len(pd.read_parquet(path))
            for path in get_train_test_paths(tmp_path / "work")
        )

    write_text(source, lines)
    assert (run_and_get_split_sizes(40), run_and_get_split_sizes(30)) == (
        (118, 40),
        (128, 30),
    )
    write_text(source, lines * 2)
    assert run_and_get_split_sizes(30) == (286, 30)


def test_raw_csv_experiment_learns_simple_rule_from_csv_lines_table(spark, tmp_path):
    lines = [
        ",".join(map(str, [i % 3 // 2, i % 3, *[i % 7] * 27])) for i in range(1000)
    ]
    table = pd.DataFrame(
        {"file_name": "a.csv", "line_no": range(1001), "line": ["label,f1", *lines]}
    )
    table.to_parquet(table_path(tmp_path, "csv_lines"))
    assert experiments.raw_csv_experiment(spark, str(tmp_path)).collect() == [
        (10, 900, 100, 1.0, 1.0)
    ]
