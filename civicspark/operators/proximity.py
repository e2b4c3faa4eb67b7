"""Groups of places on the globe that lie close together."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.operators.graph import connected_components
from civicspark.operators.relational import large
from civicspark.session import Scratch

EARTH_RADIUS = 6_371_000.0  # metres


def nearby_groups(places: DataFrame, max_gap: float, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Add ``group`` to each row of ``places``: equal for places joined by steps of at most ``max_gap`` metres.

    Places become points in space, so poles and the date line need no special care, and points in cubes whose
    diagonal is the longest step. Places of one cube belong together as they are; only distinct positions in
    neighbouring cubes are compared. Buildings bound how many of those a cube holds. A place without a position
    is a group of its own unless another row equals it.
    """
    step = 2 * EARTH_RADIUS * math.sin(max_gap / (2 * EARTH_RADIUS))  # straight through the globe
    side = step / math.sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"_x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS, "_y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS, "_z": F.sin(lat) * EARTH_RADIUS}
    cube = [f"{axis}_cube" for axis in axes]
    scratch = Scratch(places.sparkSession, "nearby")
    points = scratch.keep(places.withColumns(axes).withColumns({f"{axis}_cube": F.floor(F.col(axis) / side).cast("long") for axis in axes}))
    # stored, so that the numbers given to the cubes stay the same wherever they are read
    cubes = scratch.keep(points.select(*cube).dropna().distinct().withColumn("_cell", F.monotonically_increasing_id()))
    ahead = [F.array(*map(F.lit, by)) for by in itertools.product(range(-2, 3), repeat=3) if by > (0, 0, 0)]
    neighbours = cubes.withColumn("_by", F.explode(F.array(*ahead))) \
        .select("_cell", *[(F.col(c) + F.col("_by")[i]).alias(c) for i, c in enumerate(cube)]) \
        .join(large(cubes.withColumnRenamed("_cell", "_other")), cube).select("_cell", "_other")
    positions = points.select(*cube, *axes).distinct().join(large(cubes), cube).select("_cell", *axes)
    others = positions.select(F.col("_cell").alias("_other"), *[F.col(a).alias(f"{a}2") for a in axes])
    apart = sum(((F.col(a) - F.col(f"{a}2")) ** 2 for a in axes), F.lit(0.0))
    links = neighbours.join(large(positions), "_cell").join(large(others), "_other").filter(apart <= step * step) \
        .select(F.col("_cell").alias("a"), F.col("_other").alias("b")).distinct()
    joined = connected_components(links)
    alone = -1 - F.abs(F.xxhash64(*places.columns) / 2).cast("long")
    return points.join(large(cubes), cube, "left").join(large(joined), F.col("_cell") == F.col("vertex"), "left") \
        .select(*places.columns, F.coalesce("component", "_cell", alone).alias("group"))
