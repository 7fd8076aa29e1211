"""Graph measures of the zone-to-zone trip network: PageRank and connected components.

The network has one node per zone id and one weighted edge per zone pair, so
it is bounded by the zone list however many trips there are: the trips are
reduced to weighted edges by one partial-then-final aggregation, and the
iterations run over those edges as ordinary DataFrame joins and
aggregations. Each step references the previous step once, so several steps
form one linear plan; the state is checkpointed to the shared folder between
blocks of steps, which both cuts the lineage and lets a lost executor
recover from files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.operators.analytics import lower_medians
from tripmarts.sources.storage import ensure_checkpoint_dir, fits_broadcast

log = logging.getLogger(__name__)

DAMPING = 0.85
# Node id of the sink that gathers the rank of zones without outgoing trips.
_SINK = -1


def _no_hint(df: DataFrame) -> DataFrame:
    return df


def trip_edges(fact: DataFrame) -> DataFrame:
    """(src, dst, weight): trips per (pickup zone, dropoff zone), self-loops included."""
    return (
        fact.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every zone that appears at either end of an edge."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def pagerank(
    fact: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-9,
    max_iter: int = 1000,
    block: int = 10,
) -> DataFrame:
    """PageRank of pickup zones on the trip graph weighted by trip counts.

    The rank of zones without outgoing trips is spread evenly over all zones.
    That rank is routed through a sink node: each such zone sends its rank to
    the sink, and the sink passes what it holds on to every zone in equal
    parts in the next step (N extra edges). The fixed point is the usual
    PageRank vector, and each step stays one join against the broadcast
    transition table plus one aggregation, with no global sum in the loop.
    Iteration stops when a block of steps moves the ranks by at most ``tol``
    in total. Zones whose trips stay among themselves make the error shrink
    by only the damping factor per step, so the remaining error is about
    d^block / (1 - d^block) times the last block's change. The number of steps
    depends on the zone graph, not on the number of trips.
    Raises if ``max_iter`` steps don't suffice. Columns: location_id, rank.
    """
    spark = fact.sparkSession
    ensure_checkpoint_dir(spark)
    edges = trip_edges(fact).checkpoint()
    nodes = graph_nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").cast("int").alias("location_id"), F.lit(1.0).alias("rank"))
    id_type = nodes.schema["id"].dataType
    sink = F.lit(_SINK).cast(id_type)
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    to_sink = nodes.join(out.withColumnRenamed("src", "id"), "id", "left_anti").select(
        F.col("id").alias("src"), sink.alias("dst"), F.lit(1.0).alias("p")
    )
    from_sink = nodes.select(sink.alias("src"), F.col("id").alias("dst"), F.lit(1.0 / n).alias("p"))
    transitions = moves.unionByName(to_sink).unionByName(from_sink).checkpoint()
    # One row per zone pair with trips plus 2N: broadcast only when proven small.
    table = F.broadcast(transitions) if fits_broadcast(transitions) else transitions
    zero = nodes.select(F.col("id").alias("dst"), F.lit(0.0).alias("c")).unionByName(
        nodes.limit(1).select(sink.alias("dst"), F.lit(0.0).alias("c"))
    )
    base = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        flows = x.join(table, x.id == table.src).select("dst", (F.col("x") * F.col("p")).alias("c"))
        arriving = F.sum("c")
        return (
            flows.unionByName(zero)
            .groupBy(F.col("dst").alias("id"))
            .agg(
                F.when(F.col("id") == sink, arriving)
                .otherwise(F.lit(base) + F.lit(damping) * arriving)
                .alias("x")
            )
        )

    start = nodes.select("id", F.lit(1.0 / n).alias("x")).unionByName(
        nodes.limit(1).select(sink.alias("id"), F.lit(0.0).alias("x"))
    )
    x = start.checkpoint()
    done, moved = 0, None
    while done < max_iter:
        nxt = x
        for _ in range(block):
            nxt = step(nxt)
        nxt = nxt.checkpoint()
        done += block
        moved = (
            x.alias("a").join(nxt.alias("b"), "id")
            .where(F.col("id") != sink)
            .agg(F.sum(F.abs(F.col("a.x") - F.col("b.x"))).alias("d"))
            .first()["d"]
        )
        x = nxt
        log.debug("pagerank after %d steps: change %s", done, moved)
        if moved is None or moved <= tol:
            break
    else:
        raise RuntimeError(f"ranks still move by {moved} after {done} steps")
    real = x.where(F.col("id") != sink)
    total = F.sum("x").over(Window.partitionBy())
    return real.select(F.col("id").cast("int").alias("location_id"), (F.col("x") / total).alias("rank"))


def connected_components(fact: DataFrame, max_iter: int = 1000, block: int = 5) -> DataFrame:
    """Label every zone with the smallest zone id of its connected component (edges undirected).

    Min-label propagation: each step a node takes the smallest label among
    itself and its neighbours, until no label changes. Raises if ``max_iter``
    steps don't suffice.
    """
    spark = fact.sparkSession
    ensure_checkpoint_dir(spark)
    edges = trip_edges(fact).select("src", "dst").checkpoint()
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    nodes = graph_nodes(edges)
    links = both.union(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"))).distinct().checkpoint()

    hint = F.broadcast if fits_broadcast(nodes) else _no_hint

    def step(labels: DataFrame) -> DataFrame:
        small = hint(labels)
        return (
            links.join(small, links.src == small.id)
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("label"))
        )

    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    done, changed = 0, None
    while done < max_iter:
        prev = labels
        for _ in range(block):
            labels = step(labels)
        labels = labels.checkpoint()
        done += block
        changed = prev.alias("a").join(labels.alias("b"), "id").where(F.col("a.label") != F.col("b.label")).count()
        log.debug("components after %d steps: %d labels changed", done, changed)
        if changed == 0:
            break
    else:
        raise RuntimeError(f"{changed} labels still change after {done} steps")
    return labels.select(F.col("id").cast("int").alias("location_id"), F.col("label").cast("int").alias("component"))


def zone_distances(staged: DataFrame, min_trips: int = 3) -> DataFrame:
    """Driving distance between every two zones that trips connect, in either direction.

    Zones with at least ``min_trips`` trips between them are linked, at the lower median
    of these trips' distances. Other pairs get the length of the shortest chain of links;
    pairs that no chain joins are left out.

    Every round joins the chains that became shorter in the last one with all chains, so
    the links that a chain may have double each time.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    zones = ("pu_location_id", "do_location_id")
    between = staged.where("pu_location_id != do_location_id").select(
        F.least(*zones).alias("zone_a"), F.greatest(*zones).alias("zone_b"), "trip_distance"
    )
    direct = lower_medians(between, ["zone_a", "zone_b"], "trip_distance").checkpoint()
    links = direct.where(F.col("trips") >= min_trips).select("zone_a", "zone_b", F.col("median").alias("miles"))
    chains = links.withColumn("shorter", F.lit(True))
    while not chains.where("shorter").isEmpty():
        ways = chains.selectExpr("inline(array(struct(zone_a AS a, zone_b AS b, miles, shorter), struct(zone_b AS a, zone_a AS b, miles, shorter)))")
        new, old = ways.where("shorter").alias("n"), ways.alias("o")
        longer = new.join(old, (F.col("n.b") == F.col("o.a")) & (F.col("n.a") != F.col("o.b"))).select(
            F.least("n.a", "o.b").alias("zone_a"), F.greatest("n.a", "o.b").alias("zone_b"),
            (F.col("n.miles") + F.col("o.miles")).alias("miles"), F.lit(None).cast("double").alias("known"),
        )
        known = chains.select("zone_a", "zone_b", "miles", F.col("miles").alias("known"))
        best = longer.unionByName(known).groupBy("zone_a", "zone_b").agg(F.min("miles").alias("miles"), F.max("known").alias("known"))
        # Sums of the same links in another order differ by less than this.
        chains = best.select(
            "zone_a", "zone_b", "miles", F.coalesce(F.col("miles") < F.col("known") - 1e-9, F.lit(True)).alias("shorter")
        ).checkpoint()
    linked = F.when(F.col("trips") >= min_trips, F.col("median"))
    return chains.join(direct, ["zone_a", "zone_b"], "left").select(
        "zone_a", "zone_b", F.coalesce(linked, "miles").alias("miles"), F.coalesce("trips", F.lit(0)).alias("direct_trips")
    )
