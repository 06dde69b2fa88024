"""Connected components of the who-rated-what graph.

Users and movies are the nodes, each clean rating an edge. A component is named
after its smallest user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.operators.components import connected_components
from filmtally.plans.tables import tables

#: Movies are numbered down from here, so that every user comes before every movie (ids below 2**62).
LAST_NODE = 2**63 - 1


def component_labels(edges: DataFrame) -> DataFrame:
    """``(kind, id, component)`` of every user and movie in ``edges (user_id, movie_id)``."""
    links = edges.select(F.col("user_id").cast("long").alias("a"), (F.lit(LAST_NODE) - F.col("movie_id")).alias("b"))
    is_user = F.col("node") < 2**62
    return connected_components(links).select(
        F.when(is_user, "user").otherwise("movie").alias("kind"),
        F.when(is_user, F.col("node")).otherwise(F.lit(LAST_NODE) - F.col("node")).alias("id"),
        "component",
    )


def rater_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(kind, id, component)`` for every user and movie with a clean rating."""
    return component_labels(tables(spark, data_dir).ratings)
