"""Save and load trained ensembles in the storage layout shared by all downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from spinney.designs import Design
from spinney.functions.arrow import create_small_df
from spinney.operators.scoring import Ensembles
from spinney.sources.files import write_parquet
from spinney.sources.tables import SCHEMAS, read_table, table_path


def get_model_paths(folder: str) -> tuple[str, str]:
    """Return the paths of the node table and the settings table in a model folder."""
    return table_path(folder, "tree_nodes"), table_path(folder, "ensembles")


def save_ensemble(
    ensemble: Ensembles, design: Design, folder: str, ensemble_id: int = 0
) -> DataFrame:
    """Write a tree ensemble to ``folder`` and return the saved nodes.

    The ``tree_nodes`` table stores the nodes with their training row counts; ``ensembles`` stores the
    settings and the seed.
    """
    nodes_path, settings_path = get_model_paths(folder)
    nodes_df = ensemble.models.withColumn(
        "ensemble_id", lit(ensemble_id).cast("bigint")
    )
    saved_nodes_df = write_parquet(nodes_df, nodes_path)
    settings = {"ensemble_id": ensemble_id, **design.settings}
    settings_df = create_small_df(
        nodes_df.sparkSession,
        [settings],
        f"{SCHEMAS['ensembles']}, node_size int, seed bigint",
    )
    write_parquet(
        settings_df.withColumn("saved_at", current_timestamp()), settings_path
    )
    return saved_nodes_df


def load_ensembles(spark: SparkSession, folder: str) -> Ensembles:
    """Load all ensembles from the ``tree_nodes`` table in ``folder``."""
    return Ensembles.of_nodes(read_table(spark, folder, "tree_nodes"))
