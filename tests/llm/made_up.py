"""Synthetic texts and tables for the tests, and helpers for computing expected results."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spinney.functions.arrow import arrow_schema, create_small_df
from spinney.llm.tables import SCHEMAS
from spinney.sources.tables import table_path

SYLLABLES = "ba ko mi su re ta lo ni vé ßu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "address packed sender parcel label node component lot row size position score digest trained kept".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "two words",
    "ÉCOLE école İ ΟΔΟΣ 漢字 🙂 joined\x1cstill\x00on",
    "a" * 700,
    "ab " * 300,
    "line\nline\n\n\n \n \nline\r\nline",
]


def generate_text(seed, n_words):
    """Generate sentences from a synthetic vocabulary with a few frequent words and many rare ones."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice([".", ","] + [""] * 12)
        )
    return " ".join(words)


def make_near_duplicate(text, seed, n_edits):
    """Return a near-duplicate of ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_corrupted_text(seed, n_words):
    """Generate text with one of four types of corruption, selected by ``seed``."""
    words = generate_text(seed, n_words).split(" ")
    return [
        " ".join(word + "#$%"[len(word) % 3] * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join([words[0] + str(seed)] * n_words),
    ][seed % 4]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from tuples, with extra columns to check that operators handle column name collisions."""
    column_names = arrow_schema(schema).names
    df = create_small_df(spark, [dict(zip(column_names, row)) for row in rows], schema)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in column_names
        ),
    )


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def write_tables(folder, **tables):
    """Write every corpus table from tuples; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(folder, name))
    return str(folder)


def read_column(folder, table_name, name):
    """Read column ``name`` into a dict keyed by the table's ID (its first column)."""
    table = pq.read_table(table_path(folder, table_name))
    return dict(zip(table[0].to_pylist(), table[name].to_pylist()))


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)",
                [table_path(folder, name)],
            )
        return connection.sql(sql).to_arrow_table()


def find_connected_components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
