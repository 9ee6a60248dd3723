"""Distributed connected components using DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from restock.session import staged


def merge_components(
    edges_df: DataFrame, components_df: DataFrame | None = None
) -> DataFrame:
    """Compute connected components from ``(doc_id, partner)`` edges, merging into ``components_df`` if given.

    Returns ``doc_id, component_id`` for every non-root node. The root is the component's smallest id and
    serves as ``component_id``. Each iteration merges a component into its smallest neighbor, so the count
    at least halves every two iterations. Every iteration is materialized in the shared directory. Neither
    side of its joins has an aggregate, which lets Spark split the skewed partition of a large component.
    """
    while True:
        if components_df is not None:
            for endpoint in ("doc_id", "partner"):
                edges_df = with_component_id(
                    edges_df, components_df, endpoint, endpoint
                )
        ordered_endpoints = [
            greatest("doc_id", "partner").alias("doc_id"),
            least("doc_id", "partner").alias("partner"),
        ]
        edges_df = staged(
            edges_df.filter(col("doc_id") != col("partner")).select(*ordered_endpoints)
        )
        parents_df = edges_df.groupBy("doc_id").agg(
            F.min("partner").alias("component_id")
        )
        if edges_df.isEmpty():
            return parents_df if components_df is None else components_df
        roots_df = _compress_paths(staged(parents_df))
        if components_df is not None:
            roots_df = staged(
                with_component_id(components_df, roots_df, "component_id").unionByName(
                    roots_df
                )
            )
        components_df = roots_df


def with_component_id(
    df: DataFrame,
    components_df: DataFrame,
    node_col: str = "doc_id",
    output_col: str = "component_id",
) -> DataFrame:
    """Set ``output_col`` to the component id of ``node_col``, defaulting to the node's own id."""
    lookup_df = components_df.select(
        col("doc_id").alias("_member"), col("component_id").alias("_root")
    )
    joined_df = df.join(lookup_df, col(node_col) == col("_member"), "left")
    return joined_df.withColumn(output_col, coalesce("_root", node_col)).drop(
        "_member", "_root"
    )


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Map every node to its root by pointer jumping until convergence."""
    while True:
        ancestors_df = staged(
            with_component_id(parents_df, parents_df, "component_id", "ancestor")
        )
        if ancestors_df.filter(col("ancestor") != col("component_id")).isEmpty():
            return parents_df
        parents_df = ancestors_df.select(
            "doc_id", col("ancestor").alias("component_id")
        )
