"""The passenger route network: fewest legs between airports, by breadth-first search.

Edges are the distinct (departure, arrival) pairs of current passenger flights whose airports
are both known. Each round joins the newly reached pairs with the edges and keeps pairs not
reached before; it stops when a round adds nothing, after at most (airports - 1) rounds. The
pairs reached in each round are written once as a table of their own, so lineage stays one
round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from changeflow.operators.joins import bounded
from changeflow.plans.travel import TravelLogs, current_airports, latest_flights
from changeflow.session import new_work_dir

# Route tables stay far below this many edges; above it the edges are shuffled, not broadcast.
EDGE_BROADCAST_LIMIT = 2_000_000

REACHED_SCHEMA = StructType([
    StructField("origin", StringType()), StructField("destination", StringType()),
    StructField("legs", IntegerType()),
])


def route_edges(logs: TravelLogs) -> DataFrame:
    """Distinct directed edges between known airports of current passenger flights."""
    codes = current_airports(logs).select("airportCode")
    flights = latest_flights(logs).select(
        F.col("departureAirport").alias("src"), F.col("arrivalAirport").alias("dst")
    )
    known_src = codes.withColumnRenamed("airportCode", "src")
    known_dst = codes.withColumnRenamed("airportCode", "dst")
    return (
        flights.join(known_src, "src", "left_semi").join(known_dst, "dst", "left_semi")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst").distinct()
    )


def fewest_legs(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``origin, destination, legs`` for every ordered pair of distinct connected airports.

    Each round's newly reached pairs are written once as their own table under a fresh folder
    in the shared checkpoint root, and read back: the reached set is the union of the round
    tables, so no round recomputes or rewrites an earlier one, and lineage stays one round deep.
    """
    work = new_work_dir(spark, "route_hops")
    edges.select("src", "dst").write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    step, _ = bounded(edges, EDGE_BROADCAST_LIMIT)

    def written(df: DataFrame, legs: int) -> tuple[str, DataFrame]:
        path = f"{work}/round-{legs}"
        df.select("origin", "destination", F.lit(legs).alias("legs")).write.parquet(path)
        return path, spark.read.schema(REACHED_SCHEMA).parquet(path)

    first, frontier = written(
        edges.select(F.col("src").alias("origin"), F.col("dst").alias("destination")), 1
    )
    rounds = [first]
    legs = 1
    while True:
        legs += 1
        reached = spark.read.schema(REACHED_SCHEMA).parquet(*rounds)
        candidates = (
            frontier.join(step, frontier["destination"] == step["src"], "inner")
            .select("origin", F.col("dst").alias("destination"))
            .where(F.col("origin") != F.col("destination"))
            .distinct()
        )
        new = candidates.join(reached, ["origin", "destination"], "left_anti")
        path, frontier = written(new, legs)
        if frontier.isEmpty():
            return spark.read.schema(REACHED_SCHEMA).parquet(*rounds)
        rounds.append(path)


def airport_hops(spark: SparkSession, logs: TravelLogs) -> DataFrame:
    """Fewest flight legs between every pair of connected airports."""
    return fewest_legs(spark, route_edges(logs))
