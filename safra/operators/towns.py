"""Misread town names matched to the region dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safra.operators.joins import join_small

#: Slips that a name may have at most, and names are cut into one piece more.
MAX_SLIPS = 2


def _start(piece: Column, length: Column) -> Column:
    """Where a piece of a name of some length begins, from 0."""
    return F.floor(piece * length / F.lit(MAX_SLIPS + 1)).cast("int")


def match_misread_towns(scans: DataFrame, regions: DataFrame) -> DataFrame:
    """Each scanned quote with the region whose name is nearest to its town, by inserted, deleted and replaced characters.

    A name may differ by ``MAX_SLIPS`` characters, and by one for every four of the town. A scan with a state is only matched to regions of
    that state. ``n_nearest`` regions lie equally near; ``region_id`` is the smallest of them.

    A region's name is cut into three pieces. Two slips leave at least one of them whole, shifted by two places at most, so only towns and names that share
    such a piece are compared, and no match is missed. Each distinct town and state is matched once.
    """
    towns = scans.select("town", "state").distinct()
    length, piece, size = F.length("name"), F.col("piece"), F.col("size")
    names = regions.select("region_id", "name", length.alias("size"), F.explode(F.array(F.struct(F.lit(False).alias("any"), F.col("state")), F.struct(F.lit(True).alias("any"), F.lit("").alias("state")))).alias("scope")) \
        .where("scope.state is not null").withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(MAX_SLIPS)))) \
        .withColumn("part", F.substring("name", _start(piece, size) + 1, _start(piece + 1, size) - _start(piece, size))).select("region_id", "name", "scope.*", "size", "piece", "part")
    shifts = F.sequence(F.lit(-MAX_SLIPS), F.lit(MAX_SLIPS))
    probes = towns.withColumn("size", F.explode(F.transform(shifts, lambda x: F.length("town") + x))).withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(MAX_SLIPS)))) \
        .withColumn("shift", F.explode(shifts)).withColumn("start", _start(piece, size) + F.col("shift")).withColumn("n", _start(piece + 1, size) - _start(piece, size)) \
        .where((size >= 0) & (F.col("start") >= 0) & (F.col("start") + F.col("n") <= F.length("town"))) \
        .select("town", F.col("state").alias("own_state"), F.col("state").isNull().alias("any"), F.coalesce("state", F.lit("")).alias("state"), "size", "piece", F.substring("town", F.col("start") + 1, F.col("n")).alias("part")).distinct()
    allowed = F.least(F.lit(MAX_SLIPS), F.floor(F.length("town") / 4))
    near = join_small(probes, names, ["any", "state", "size", "piece", "part"]).select("town", "own_state", "region_id", "name").distinct() \
        .withColumn("distance", F.levenshtein("town", "name")).where(F.col("distance") <= allowed)
    best = near.groupBy("town", "own_state", "distance").agg(F.count("*").alias("n_nearest"), F.min("region_id").alias("region_id")) \
        .groupBy("town", "own_state").agg(F.min(F.struct("distance", "n_nearest", "region_id")).alias("best")).alias("b")
    found = scans.alias("s").join(best, (F.col("s.town") == F.col("b.town")) & F.col("s.state").eqNullSafe(F.col("b.own_state")), "left")
    return found.select("scan_id", "best.region_id", "best.distance", F.coalesce("best.n_nearest", F.lit(0)).cast("bigint").alias("n_nearest"))
