"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloop.operators.joins import skew_join
from intentloop.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges must point from a `node` to a smaller `root`. The smallest node of a component has
    no output row. The number of iterations is at most polylogarithmic, the edge count never grows,
    and each step is materialised to the shared scratch directory.
    """
    edges_df = materialize(edges_df.select("node", "root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_large_star(materialize(_small_star(edges_df))))
    return edges_df


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    joined_df = skew_join(edges_df, _get_min_roots(edges_df), ["node"])
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(child.alias("node"), F.col("lowest").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum root of its current root, if there is one."""
    joined_df = skew_join(
        edges_df,
        _get_min_roots(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees_df.filter("has_root = 1 AND n > 1").count() == 0
