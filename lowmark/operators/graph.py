"""Connected components of items linked by shared keys.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and each iteration roughly halves the length of any
path. High-degree nodes are only aggregated with ``min`` or looked up; their neighbours are never
collected.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.operators.skew import lookup
from lowmark.sources.workspace import materialize, scratch_folder


def with_component(
    items: DataFrame, memberships: DataFrame, id_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``component``, the smallest ID in each item's connected component.

    Two items are connected if they have the same non-null ``key_cols`` values in ``memberships``.
    Each item gets an edge only to the smallest ID with that key, which avoids enumerating all pairs.
    """
    valid_memberships = memberships.select(id_col, *key_cols).dropna()
    min_ids = valid_memberships.groupBy(*key_cols).agg(F.min(id_col).alias("parent"))
    edges = lookup(valid_memberships, min_ids, key_cols).select(
        F.col(id_col).alias("child"), "parent"
    )
    roots = component_roots(edges.filter("child > parent"))
    labelled = lookup(items, roots.withColumnRenamed("child", id_col), [id_col])
    return labelled.withColumn("component", F.coalesce("parent", id_col)).drop("parent")


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every ``child`` to a single ``parent``, the smallest node in its component.

    Each input edge must point from a child to a smaller parent. Roots have no row of their own.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        checkpoint_names = (f"pass-{iteration}" for iteration in count())
        edges = materialize(edges.distinct(), next(checkpoint_names), scratch_dir)
        while not _has_converged(edges):
            edges = materialize(
                _small_star(_large_star(edges)), next(checkpoint_names), scratch_dir
            )
        return materialize(edges, "roots")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = lookup(edges, grandparents, ["parent"])
    return joined.select("child", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each child's edge to its smallest parent, and connect its other parents to that one."""
    child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = lookup(edges, _min_parents(edges), ["child"])
    return joined.select(
        child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has one parent and no children, so that all parents are roots."""
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 0) AS (item, is_child)")
    degrees = endpoints.groupBy("item").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
