"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col

from tidemart.operators.joins import join_lookup
from tidemart.sources.scratch import materialize, materialize_with_metrics


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given (`id`, `other`) edges, map each `id` to the smallest id in its component, as `root`.

    The roots themselves are omitted. In each iteration, every node takes its smallest neighbour as
    its parent, points to its grandparent, and moves its other edges to their endpoints' parents.
    This halves path lengths, so even long chains converge quickly. Each iteration is materialized,
    which truncates the lineage and limits recomputation after executor loss to one iteration.
    """
    edges, metrics = materialize_with_metrics(
        _orient_edges(pairs, "id", "other").distinct()
    )
    n_changed = metrics["rows"]
    while n_changed:
        parents = materialize(edges.groupBy("id").agg(F.min("root").alias("root")))
        joined = with_root(edges, parents, "id", "parent")
        joined = with_root(joined, parents, "root", "next", keys_from=edges)
        compressed = _orient_edges(
            joined,
            "if(root = parent, id, parent)",
            "next",
            "root != parent OR root != next AS moved",
        )
        deduplicated = compressed.groupBy("id", "root").agg(
            bool_or("moved").alias("moved")
        )
        edges, metrics = materialize_with_metrics(deduplicated, moved="count_if(moved)")
        edges = edges.drop("moved")
        n_changed = metrics["moved"]
    return edges


def with_root(
    df: DataFrame,
    roots: DataFrame,
    node_col: str,
    output_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Set `output_col` to the root of `node_col`, defaulting to the node itself."""
    lookup = roots.select(col("id").alias(node_col), col("root").alias("_root"))
    joined = join_lookup(df, lookup, node_col, "left", keys_from)
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _orient_edges(df: DataFrame, src: str, dst: str, *extra_exprs: str) -> DataFrame:
    """Orient edges from the larger endpoint (`id`) to the smaller (`root`), dropping self-loops."""
    endpoints = f"greatest({src}, {dst}) AS id", f"least({src}, {dst}) AS root"
    return df.selectExpr(*endpoints, *extra_exprs).filter("id != root")
