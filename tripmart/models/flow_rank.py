"""PageRank over the zone graph, with edges weighted by trip count."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tripmart.operators.frames import broadcast_if_small
from tripmart.operators.zones import ROUTE_KEYS
from tripmart.session import checkpoint


def rank_zones(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and its PageRank score.

    With probability ``damping`` the random walk follows an outbound trip. Otherwise, or at a
    dangling node, it teleports to a random zone. Scores are therefore proportional to the expected
    visits before the first teleport, summed over walks starting in every zone.

    Trips are scanned once to get counts per route. Each squaring of the transition matrix then
    doubles the walk length covered, so seven cover the 175 steps required by the defaults.
    Squaring is a self-join on routes, so its cost is independent of the number of trips.
    """
    if not 0 < damping < 1:
        raise ValueError(f"Damping must lie between 0 and 1, got {damping}.")
    routes = checkpoint(
        trips.groupBy(*ROUTE_KEYS).count().toDF("origin", "destination", "trips")
    )
    is_origin = col("side") == "origin"
    zones = (
        routes.unpivot("trips", ["origin", "destination"], "side", "location_id")
        .groupBy("location_id")
        .agg(
            F.sum(when(is_origin, col("trips")).otherwise(0)).alias("trips_out"),
            F.sum(when(~is_origin, col("trips")).otherwise(0)).alias("trips_in"),
        )
    )
    probability = (
        damping * col("trips") / F.sum("trips").over(Window.partitionBy("origin"))
    )
    transitions = routes.select("origin", "destination", probability.alias("weight"))
    # Store the cumulative visit vector as an extra matrix row with a null origin.
    matrix = transitions.union(zones.select(lit(None), "location_id", lit(1.0)))
    steps = math.log(tolerance / 2) / math.log(damping)
    for _ in range(math.ceil(math.log2(steps)) - 1):
        matrix = checkpoint(_apply_transition_matrix(matrix, matrix))

    visits = _apply_transition_matrix(matrix.filter(isnull("origin")), matrix)
    score = col("weight") / F.sum("weight").over(Window.partitionBy("origin"))
    scores = visits.select(
        col("destination").alias("location_id"), score.alias("score")
    )
    return zones.join(scores, "location_id")


def _apply_transition_matrix(left: DataFrame, matrix: DataFrame) -> DataFrame:
    """Multiply ``left`` by the transitions in ``matrix``, accumulating into the visit vector."""
    # Repartition because even a small matrix yields many products, which would run in one task.
    repartitioned = left.repartition(
        left.sparkSession.sparkContext.defaultParallelism, "origin"
    )
    transitions = broadcast_if_small(matrix.toDF("stop", "end", "second"))
    joined = repartitioned.toDF("origin", "stop", "first").join(transitions, "stop")
    products = joined.select("origin", "end", col("first") * col("second"))
    walks = left.filter(isnull("origin")).union(products)
    return walks.groupBy("origin", "destination").agg(F.sum("weight").alias("weight"))
