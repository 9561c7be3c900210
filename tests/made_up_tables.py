"""Small test tables covering edge cases. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from spinney.sources.tables import SCHEMAS, feature_names, table_path

START = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def to_arrow_table(name, rows):
    """Build an Arrow table from tuples whose values follow the declared schema's column order."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder, tables):
    """Write every declared table to Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def generate_edge_case_tables():
    rng = random.Random(7)
    tables = {
        "csv_lines": csv_lines(rng),
        "train_rows": generate_feature_rows(rng, 700, first_id=-300),
        "test_rows": generate_feature_rows(rng, 120, first_id=2**40),
        "ensembles": _generate_ensembles(),
        "tree_nodes": _generate_tree_nodes(rng),
        "experiment_requests": _generate_requests(),
        "predictions": _generate_predictions(rng),
        "job_runs": _generate_job_runs(),
        "log_lines": _generate_log_lines(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_observation(rng):
    """Generate a label and features: f3 duplicates f1, f5 is constant, f6 has three values, f7 has extreme outliers."""
    features = [rng.randint(-300, 300) / 64 for _ in feature_names()]
    features[2], features[4], features[5] = (
        features[0],
        1.0,
        rng.choice([-0.0, 0.0, 2.5]),
    )
    features[6] = 1e9 if rng.random() < 0.01 else rng.random()
    positive_prob = 0.85 if (features[0] > 0.5) != (features[1] > 2) else 0.2
    return float(rng.random() < positive_prob), features


def generate_feature_rows(rng, num_rows, first_id):
    rows = []
    for i in range(num_rows):
        label, features = _generate_observation(rng)
        if i % 23 == 0:
            label = rng.choice(
                [None, math.nan, math.inf, 0.9999999, -0.25, 1.5, -1.0, 2.0, 1e12]
            )
        if i % 31 == 0:
            features[rng.randrange(len(features))] = rng.choice(
                [None, math.nan, math.inf, -math.inf]
            )
        source = (
            "a.csv"
            if i % 3 == 0
            else rng.choice(["A.csv", "é.csv.gz", "", None, "a.csv "])
        )
        values = rows[-1][2:] if i % 17 == 1 else (label, *features)
        rows.append(
            (
                first_id + 3 * i + (i > 400) * 2**33,
                "lone.csv" if i == 5 else source,
                *values,
            )
        )
    return rows


def csv_lines(rng):
    def make_line(**overrides):
        label, features = _generate_observation(rng)
        fields = [
            f"{value:.18e}" if rng.random() < 0.5 else str(value)
            for value in (label, *features)
        ]
        return ",".join(
            overrides.get(f"at{i}", field) for i, field in enumerate(fields)
        )

    valid_fields = ["1.", ".5", "+2.5E-1", "  7 ", "-0", "1e-400"]
    invalid_fields = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1d",
        "1 2",
        ".",
        "1e",
        '"1"',
        "١",
        "\t1",
        "1 ",
        "1_0",
    ]
    lines = [make_line() for _ in range(150)]
    lines += [make_line(at3=field) for field in valid_fields + invalid_fields]
    lines += [
        None,
        "",
        "   ",
        ",",
        "label,f1",
        make_line() + ",",
        make_line() + make_line(),
        make_line(at0="7.5"),
        make_line(at0="x", at28="y"),
    ]
    lines += [lines[0], "9" * 40_000 + "x" + ",1" * 28]
    filenames = [
        "b.csv",
        "B.csv.gz",
        "é.csv",
        "a 10.csv",
        "a+9.csv.gz",
        "\U0001f600.csv",
        "～.csv",
    ]
    return [
        (filenames[0] if i % 3 == 0 else rng.choice(filenames), 2 * i + 1, text)
        for i, text in enumerate(lines)
    ]


def _generate_ensembles():
    settings = [
        (1, 12, 4, 16, "MajorityVote"),
        (2, 5, 4, 16, "MeanProbability"),
        (3, 1, 0, 1, None),
        (4, 1, 5, 20, "MajorityVote"),
        (5, 2, 5, 20, "meanprobability"),
        (6, 0, 5, 20, "MajorityVote"),
    ]
    return [
        (*fields, "Disjoint", None, aggregation, START)
        for *fields, aggregation in settings
    ]


def _generate_tree_nodes(rng):
    def make_tree(depth):
        splits = {
            node_no: (rng.choice([1, 2, 5, 6, 28]), rng.randint(-8, 8) / 4)
            for node_no in range(1, 2**depth)
        }
        return {
            node_no: (
                *splits.get(node_no, (None, None)),
                rng.choice([0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0]),
            )
            for node_no in range(1, 2 ** (depth + 1))
        }

    def drop_node(nodes, dropped_node_no):
        return {
            node_no: node
            for node_no, node in nodes.items()
            if node_no != dropped_node_no
        }

    trees = {(1, 2 * i): make_tree(1 + i % 4) for i in range(12)}
    trees[2, 0] = drop_node(make_tree(3), 1)
    trees[2, 1] = drop_node(make_tree(3), 5)
    trees[2, 4] = make_tree(3) | {3: (2, None, 0.5)}
    trees[2, 7] = make_tree(3) | {2: (None, 1.0, 0.25)}
    trees[2, 9] = {2**depth: (1, 4.0 - depth / 8, depth / 40) for depth in range(41)}
    trees[3, 0] = {1: (None, None, 0.5)}
    trees[4, 0] = drop_node(make_tree(2), 1)
    trees[5, 0], trees[5, 1] = {1: (None, None, 0.9)}, {1: (None, None, 0.1)}
    trees[-(2**40), 3] = make_tree(2)
    return [
        (*key, node_no, *node)
        for key, nodes in trees.items()
        for node_no, node in nodes.items()
    ]


def _generate_requests():
    settings = [
        (None, None, None, None, None, None, None),
        (10, 20, 100, 5, "Disjoint", math.nan, "MeanProbability"),
        (4, 3, 8, 1, "SampledFraction", None, "MajorityVote"),
        (4, 3, 8, 1, "SampledFraction", 0.25, "MajorityVote"),
        (4, 3, 8, 9, "SampledFraction", 0.25, "MeanProbability"),
        (2, 2**31 - 1, 1, 5, "SampledFraction", 300.0, None),
        (0, 0, 1, 1, "SampledFraction", None, None),
        (1, 1, 1, 0, "?", None, None),
        (1, 1, 1, 1, "disjoint", None, ""),
        *(
            (1, 1, 1, 1, "SampledFraction", fraction, "")
            for fraction in (0.0, -1.0, math.nan, math.inf, 1.0)
        ),
    ]
    return [(2**33 + i, *request) for i, request in enumerate(settings)]


def _generate_predictions(rng):
    def sample_label(score):
        return int(rng.random() < 0.2 + 0.6 * score)

    evaluations = {
        1: [(score := rng.random(), sample_label(score)) for _ in range(2500)],
        2: [
            (score := rng.randint(0, 10) / 10, sample_label(score)) for _ in range(600)
        ],
        3: [
            (0.5 + (raw_score := rng.random()) * 1e-12, sample_label(raw_score))
            for _ in range(1500)
        ],
        4: [(0.5, i % 2) for i in range(50)],
        5: [(rng.random(), 1) for _ in range(9)],
        6: [(float(i % 2), i % 2) for i in range(10)] + [(-0.0, 0)],
        7: [
            (None, 1),
            (math.nan, 0),
            (1.5, 1),
            (-0.1, 0),
            (0.5, None),
            (0.5, 2),
            (0.5, -1),
        ],
        -8: [(0.75, 1)] + [(0.25, 1)] * 127 + [(math.inf, 0)],
    }
    rows = [
        (
            eval_id,
            i,
            score,
            label,
            (
                None
                if i % 97 == 3
                else START + timedelta(minutes=rng.randrange(0, 240, 10))
            ),
        )
        for eval_id, predictions in evaluations.items()
        for i, (score, label) in enumerate(predictions)
    ]
    return rows + rng.sample(rows, 400)


def _generate_job_runs():
    node_counts = [2, 4, 8, 2, None, 0, -1, 4]
    states = ["COMPLETED"] * 5 + ["FAILED", None]
    jobs = ["Sweep"] + ["sweep"] * 4
    return [
        (
            run_id,
            run_id % 2,
            jobs[run_id % 5],
            node_counts[run_id // 2 % 8],
            states[run_id % 7],
            START - timedelta(run_id % 3),
        )
        for run_id in range(1, 30)
    ]


def _generate_log_lines(rng):
    def make_result_line():
        max_depth, max_nodes = rng.choice([(5, 20), (10, 50), (5, 50)])
        tokens = [
            f"label={rng.choice(['a', 'size=1', 'é', ''])}",
            f"numModels={rng.choice(['10', '010', '20', '7'])}",
            f"maxDepth={max_depth} maxNodes={max_nodes}",
            f"sampling={rng.choice(['Disjoint', 'SampledFraction(0.1)', 'SampledFraction', '(x)'])}",
            f"aggregation={rng.choice(['MajorityVote', 'MeanProbability', ''])}",
            f"trainRows={rng.choice([900, 9000])}",
            f"accuracy={rng.choice(['0.5', '.75', 'NaN', '0,5'])}",
            f"auc={rng.choice(['0.7', '7E-1', '0.81', '1.', '-2e-1', '1e999'])}",
        ]
        return "RESULT " + rng.choice([" ", "  "]).join(
            token for token in tokens if rng.random() < 0.95
        )

    def make_scaling_line():
        mode = rng.choice(["mode=shared", "mode=naive", "mode=", ""])
        n_train = rng.choice([900, 900, 9000, 0])
        seconds = rng.choice(["1.5", "12", "30.25", "0", "NaN"])
        return (
            f"SCALING {mode} trainRows={n_train} sweepSize=48 elapsedSeconds={seconds}"
        )

    edge_cases = [
        None,
        "",
        "RESULT",
        "RESULT ",
        "RESULTS auc=0.99",
        " RESULT auc=0.99",
        "result auc=0.99",
        "RESULT auc=0.9 auc=oops xauc=0.2 label=auc=0.3 stray",
        "RESULT numModels=1234567890123456789 testRows=x testCount=3 auc=0.95",
        "RESULT model=DecisionTree trainSeconds=1.5 auc=0.75",
        "RESULT model= numModels=3 elapsedSeconds=2 auc=0.6",
        "CHECK numModels=40 fraction=1.0 totalRows=9 totalTrained=360 elapsedSeconds=2.5",
        "[scaling] sweepSize=48",
        "[scaling] sweepSize=12 sweepSize=-1",
        "INFO " + "chatter " * 2000,
    ]
    rows = []
    for run_id in range(3, 33):
        for line_no in range(1, 500 if run_id == 4 else 40):
            line = rng.choice(
                [
                    make_result_line,
                    make_result_line,
                    make_scaling_line,
                    lambda: rng.choice(edge_cases),
                ]
            )()
            rows.append(
                (
                    run_id,
                    line_no,
                    None if run_id == 9 else START + timedelta(seconds=line_no // 3),
                    line,
                )
            )
    return rows + rng.sample(rows, 200) + [(99, 1, None, None)]
