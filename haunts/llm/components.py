"""Connected components for graphs that are already close to a star forest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from haunts.plans.joins import lookup_join
from haunts.plans.scratch import LoopState


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in the component.

    ``edges`` has two columns, the larger node first, and should be cheap to read. Each iteration picks a node's
    smallest target as its parent, reattaches its other targets to that parent, and applies pointer jumping. The edge
    count never grows, and star graphs converge in a single iteration.
    """
    edges = edges.toDF("node", "root")
    state = LoopState()
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        ancestors = lookup_join(
            lookup_join(edges, parents, "node"),
            parents.toDF("parent", "grandparent"),
            "parent",
            "left",
        )
        is_reattached = col("root") != col("parent")
        updated_edges = ancestors.groupBy(
            when(is_reattached, col("root")).otherwise(col("node")).alias("node"),
            coalesce("grandparent", "parent").alias("root"),
        ).agg(bool_or(is_reattached | col("grandparent").isNotNull()).alias("moved"))
        updated_edges = state.advance(updated_edges)
        edges = updated_edges.drop("moved")
        if not updated_edges.agg(bool_or("moved")).first()[0]:
            return edges
