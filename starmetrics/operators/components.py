"""Connected components: group records that are transitively linked by shared keys.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never exceeds that of the input, and the
number of iterations grows with the logarithm of the longest chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize


def build_edges_from_shared_keys(df: DataFrame, id_: str, key: str) -> DataFrame:
    """Build an edge from each record (``high``) to the smallest id that shares its key (``low``).

    A key shared by n records produces n - 1 edges rather than all pairs. Null keys produce no edges.
    """
    df = df.where(col(key).isNotNull()).select(col(id_).alias("high"), key)
    groups = df.groupBy(key).agg(
        F.min("high").alias("low"), count("*").alias("_records")
    )
    shared_keys = materialize(groups.where("_records > 1").drop("_records"))
    return lookup(df, shared_keys, [key]).where("high > low").select("high", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``component``, the smallest id that it is connected to.

    ``edges`` has two id columns. The result omits isolated ids and the smallest id of each component.
    """
    edges = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("id", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the ``low`` endpoint of each edge with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "nvl(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each id and its other smaller neighbours directly to its minimum neighbour."""
    with_min_neighbour = lookup(edges, _get_min_neighbours(edges), ["high"])
    return with_min_neighbour.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id with an edge to a smaller id has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, is_high)")
    vertex_status = endpoints.groupBy("id").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return vertex_status.where("unsettled").isEmpty()
