"""Graph measures of the zone-to-zone trip network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmarts.operators import graph
from tripmarts.plans.warehouse import marts_for

# Zones reachable from each other through trips in either direction (transitive closure).
ZONE_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
    SELECT pu_location_id AS a, do_location_id AS b FROM fct_trips
    UNION SELECT do_location_id, pu_location_id FROM fct_trips
    UNION SELECT pu_location_id, pu_location_id FROM fct_trips
    UNION SELECT do_location_id, do_location_id FROM fct_trips
),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
)
SELECT a AS location_id, CAST(min(b) AS INTEGER) AS component FROM reach GROUP BY a
"""


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones on the trip graph weighted by trip counts."""
    return graph.pagerank(marts_for(spark, data_dir).fact())


def zone_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone with the smallest zone id of its connected component."""
    return graph.connected_components(marts_for(spark, data_dir).fact())


def zone_distance_matrix(spark: SparkSession, data_dir: str, min_trips: int = 3) -> DataFrame:
    """How far is it by cab between every two zones?"""
    return graph.zone_distances(marts_for(spark, data_dir).staged_trips(), min_trips)
