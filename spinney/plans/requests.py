"""Validate experiment requests, plan their training runs and execute them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from spinney.designs import (
    AGGREGATIONS,
    DISJOINT,
    SAMPLED_FRACTION,
    SAMPLINGS,
    Bagging,
    Design,
    TreeLimits,
)
from spinney.functions.arrow import create_small_df
from spinney.functions.records import Emit, format_record
from spinney.operators.search import (
    QUALITY_SCHEMA,
    QualityMetrics,
    SearchPlan,
    build_result_rows,
)
from spinney.operators.training_set import TrainingSet
from spinney.plans.experiments import read_train_test
from spinney.runtime import checkpoint, make_scratch_path
from spinney.sources.files import require_safe_outputs, write_parquet
from spinney.sources.keyed_table import KeyedTable
from spinney.sources.labelled import read_train_rows
from spinney.sources.tables import (
    read_with_schema,
    read_table,
    get_train_test_paths,
    table_path,
)

# Hyperparameters that affect training. Aggregation only affects how the trees' predictions are combined.
TRAINING_SETTINGS = (
    "num_models",
    "max_depth",
    "max_nodes",
    "node_size",
    "sampling",
    "fraction",
)

_SETTINGS_SCHEMA = "num_models int, max_depth int, max_nodes int, node_size int, sampling string, fraction double, aggregation string"
_RESULT_SCHEMA = f"request_id bigint, num_models int, sampling string, aggregation string, {QUALITY_SCHEMA}"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults to each request and set ``status`` to ``ok`` or the first validation error."""
    defaults = {
        name: Design().settings[name]
        for name in (*TRAINING_SETTINGS, "aggregation")
        if name != "fraction"
    }
    status_expr = f"""CASE
        WHEN num_models < 1 THEN 'bad_num_models'
        WHEN least(max_depth, max_nodes, node_size) < 1 THEN 'bad_tree'
        WHEN sampling NOT IN {SAMPLINGS} THEN 'bad_sampling'
        WHEN sampling = '{SAMPLED_FRACTION}' AND NOT (fraction > 0 AND fraction < double('inf')) THEN 'bad_fraction'
        WHEN aggregation NOT IN {AGGREGATIONS} THEN 'bad_aggregation'
        ELSE 'ok' END"""
    fraction_expr = f"IF(status = 'ok' AND sampling = '{SAMPLED_FRACTION}', coalesce(fraction, 1D / num_models), NULL)"
    return (
        requests.fillna(defaults)
        .withColumn("status", expr(status_expr))
        .withColumn("fraction", expr(fraction_expr))
        .select("request_id", "status", *TRAINING_SETTINGS, "aggregation")
    )


def deduplicate_trainings(requests: DataFrame) -> DataFrame:
    """Return one row per distinct training configuration among the requests that passed validation."""
    return (
        requests.where("status = 'ok'")
        .groupBy(*TRAINING_SETTINGS)
        .agg(
            expr("min(request_id) AS first_request_id"),
            expr("count(*) AS n_requests"),
            expr("sort_array(collect_set(aggregation)) AS aggregations"),
        )
    )


def run_requests(
    spark: SparkSession,
    requests_path: str,
    train_path: str,
    test_path: str,
    output_folder: str,
    trainings_at_once: int = 32,
    emit: Emit = print,
) -> DataFrame:
    """Run the valid requests that have no stored result yet, and return all stored results.

    Results are upserted into ``results`` after every ``trainings_at_once`` training runs, so an interrupted
    search resumes after the last completed page. Invalid requests are written to ``invalid_requests``.
    """
    results_path = f"{output_folder}/results"
    invalid_path = table_path(output_folder, "invalid_requests")
    require_safe_outputs(
        spark, [requests_path, train_path, test_path], [results_path, invalid_path]
    )
    results = KeyedTable(spark, results_path, ["request_id"], _RESULT_SCHEMA)
    requests = validate_requests(
        read_with_schema(spark, requests_path, "experiment_requests")
    )
    invalid_df = write_parquet(requests.where("status != 'ok'"), invalid_path)
    for status, count in sorted(invalid_df.groupBy("status").count().collect()):
        emit(format_record("[requests]", invalid=count, status=status))

    pending_df = checkpoint(
        requests.where("status = 'ok'").join(results.read(), "request_id", "left_anti")
    )
    train, test = read_train_test(spark, train_path, test_path)
    for page in _paginate_trainings(
        deduplicate_trainings(pending_df), trainings_at_once
    ):
        rows = _run_designs(
            [design for config in page for design in _build_designs(config)],
            train,
            test,
            emit,
        )
        metrics_df = create_small_df(
            spark, rows, f"{_SETTINGS_SCHEMA}, {QUALITY_SCHEMA}"
        )
        join_cond = [
            pending_df[name].eqNullSafe(metrics_df[name])
            for name in (*TRAINING_SETTINGS, "aggregation")
        ]
        # A page has at most two results per training run, which bounds the broadcast size.
        completed_df = pending_df.join(broadcast(metrics_df), join_cond)
        results.upsert(
            completed_df.select(
                "request_id", *(metrics_df[name] for name in results.read().columns[1:])
            )
        )
    return results.read()


def _run_designs(
    designs: list[Design], train: TrainingSet, test: DataFrame, emit: Emit
) -> list[dict]:
    """Train and evaluate the designs, returning one result row for each.

    Designs whose sampled row count would overflow a bigint are logged and get null metrics.
    """
    rows = []
    if trainable := [
        design for design in designs if design.bagging.is_countable(train.n_rows)
    ]:
        plan = SearchPlan(trainable)
        emit(
            format_record(
                "[requests]",
                designs=len(plan.designs),
                trainingPasses=plan.training_passes,
            )
        )
        rows += build_result_rows(plan.designs, plan.run(train, test))
    for design in (design for design in designs if design not in trainable):
        emit(
            format_record(
                "[requests]",
                notTrained="tooManyCopies",
                fraction=design.bagging.fraction,
            )
        )
        rows += build_result_rows([design], [QualityMetrics(test.count())])
    return rows


def _paginate_trainings(configs_df: DataFrame, size: int) -> Iterator[list[Row]]:
    """Yield pages of up to ``size`` training configurations, using keyset pagination on ``first_request_id``."""
    remaining_df = configs_df
    while page := remaining_df.orderBy("first_request_id").take(size):
        yield page
        remaining_df = configs_df.where(
            col("first_request_id") > page[-1].first_request_id
        )


def _build_designs(config: Row) -> list[Design]:
    bagging = Bagging(config.num_models, config.fraction)
    limits = TreeLimits(config.max_depth, config.max_nodes, config.node_size)
    return [Design(bagging, limits, aggregation) for aggregation in config.aggregations]


def request_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every request with defaults applied and its validation status."""
    return validate_requests(read_table(spark, sf_dir, "experiment_requests"))


def shared_training_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct training runs required by the requests, with their expected row counts."""
    n_rows = read_train_rows(spark, sf_dir).count()
    return (
        deduplicate_trainings(request_validation(spark, sf_dir))
        .selectExpr(
            "first_request_id",
            *TRAINING_SETTINGS,
            "n_requests",
            "size(aggregations) AS n_aggregations",
            f"IF(sampling = '{DISJOINT}', {n_rows}D / num_models, {n_rows}D * fraction) AS expected_bag_rows",
        )
        .selectExpr("*", "expected_bag_rows * num_models AS expected_total_rows")
    )


def requested_experiments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every valid request, training each distinct configuration only once."""
    requests_path = table_path(sf_dir, "experiment_requests")
    return run_requests(
        spark,
        requests_path,
        *get_train_test_paths(sf_dir),
        make_scratch_path(spark, "requests"),
    )
