"""Entity profiles: nearest neighbours by cosine similarity, and clusters.

An entity's profile is its vector of keyword counts. Cosine similarity only
sees the direction, so profiles are scaled to unit length; the most similar
entities are then the nearest unit vectors.

Nearest neighbours are found exactly without comparing all pairs. Entities
with the same direction collapse into one point that keeps its smallest
names. Grids over the unit vectors, each twice as fine as the one before, tell
how crowded the surroundings of every point are: the finest cell around it that
holds enough names bounds how far its nearest neighbours can be, and only
points within that distance are compared with it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwtally.functions.text import clean_keywords
from kwtally.sources.storage import checkpoint_dir

# Grids have cells of side 2, 1, 1/2 and so on; the first one is a single cell.
GRIDS = 30
# Cells are searched in so many dimensions at most, since each one triples them.
SEARCH_DIMENSIONS = 4


def profile_vectors(counts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``entity, k0..kn, u0..un``: keyword counts (zeros filled) and their unit vector."""
    words = clean_keywords(keywords)
    sums = [
        F.coalesce(F.sum(F.when(F.col("keyword") == w, F.col("cnt"))), F.lit(0)).cast("double").alias(f"k{i}")
        for i, w in enumerate(words)
    ]
    vec = counts.groupBy("entity").agg(*sums)
    norm = F.sqrt(sum((F.col(f"k{i}") * F.col(f"k{i}") for i in range(len(words))), F.lit(0.0)))
    vec = vec.withColumn("_norm", norm).where(F.col("_norm") > 0)
    for i in range(len(words)):
        vec = vec.withColumn(f"u{i}", F.col(f"k{i}") / F.col("_norm"))
    return vec.drop("_norm")


def _cell(grid: Column, dims: int) -> Column:
    """Cell of a point in a grid, along its first ``dims`` dimensions."""
    per_unit = F.pow(F.lit(2.0), grid - 1)
    return F.array(*(F.floor(F.col(f"u{i}") * per_unit) for i in range(dims)))


def profile_points(vectors: DataFrame, dims: int, keep: int) -> DataFrame:
    """One row per direction: ``dir``, its smallest profile, unit vector and ``keep`` smallest ``names``."""
    names = (
        vectors.select("dir", "entity")
        .withColumn("_r", F.row_number().over(Window.partitionBy("dir").orderBy("entity")))
        .where(F.col("_r") <= keep)
        .groupBy("dir")
        .agg(F.array_sort(F.collect_list("entity")).alias("names"))
    )
    smallest = vectors.groupBy("dir").agg(F.min(F.struct(*(f"k{i}" for i in range(dims)))).alias("k"))
    norm = F.sqrt(sum((F.col(f"k{i}") * F.col(f"k{i}") for i in range(dims)), F.lit(0.0)))
    points = smallest.select("dir", "k.*").select("*", *((F.col(f"k{i}") / norm).alias(f"u{i}") for i in range(dims)))
    return points.join(names, "dir")


def _sharing_cells(seekers: DataFrame, points: DataFrame, dims: int, reach: int) -> DataFrame:
    """Pair each seeker with the points up to ``reach`` cells away in its ``grid``; theirs is the struct ``b``."""
    used = [r.grid for r in seekers.select("grid").distinct().collect()]
    step = F.explode(F.array(*(F.array(*map(F.lit, x)) for x in itertools.product(range(-reach, reach + 1), repeat=dims))))
    probes = seekers.withColumn("cell", _cell(F.col("grid"), dims)).withColumn("step", step)
    probes = probes.withColumn("cell", F.zip_with("cell", "step", lambda x, y: x + y)).drop("step")
    placed = points.withColumn("grid", F.explode(F.array(*map(F.lit, used)).cast("array<int>")))
    placed = placed.select("grid", _cell(F.col("grid"), dims).alias("cell"), F.struct(*points.columns).alias("b"))
    return probes.join(placed, ["grid", "cell"])


def nearby_points(points: DataFrame, dims: int, keep: int) -> DataFrame:
    """Pairs of points, the second as struct ``b``, that hold the ``keep`` nearest names of every point.

    The finest cell with ``keep`` names gives a distance within which a
    point has that many; the search then takes the cells next to the point's
    own in a grid whose side is at least this distance.
    """
    in_grids = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))).alias("grid"))
    in_grids = in_grids.select("dir", "grid", _cell(F.col("grid"), dims).alias("cell"), F.size("names").alias("n"))
    enough = in_grids.groupBy("grid", "cell").agg(F.sum("n").alias("n")).where(F.col("n") >= keep)
    finest = in_grids.drop("n").join(enough, ["grid", "cell"]).groupBy("dir").agg(F.max("grid").alias("grid"))
    around = _sharing_cells(points.join(finest, "dir").checkpoint(), points, dims, reach=0)
    distance = F.sqrt(sum(((F.col(f"u{i}") - F.col(f"b.u{i}")) ** 2 for i in range(dims)), F.lit(0.0)))
    within = around.select("dir", distance.alias("distance"), F.explode("b.names"))
    within = within.withColumn("_r", F.row_number().over(Window.partitionBy("dir").orderBy("distance")))
    within = within.where(F.col("_r") <= keep).groupBy("dir").agg(F.max("distance").alias("within"))
    # The side of a grid is 2 ** (1 - grid).
    grid = F.floor(1 - F.log2(F.col("within") * 1.000001 + 1e-12)).cast("int")
    grid = F.greatest(F.least(F.coalesce(grid, F.lit(0)), F.lit(GRIDS - 1)), F.lit(0))
    seekers = points.join(within, "dir", "left").withColumn("grid", grid).checkpoint()
    return _sharing_cells(seekers, points, min(dims, SEARCH_DIMENSIONS), reach=1)


def similar_entities(counts: DataFrame, keywords: Sequence[str], k: int = 3) -> DataFrame:
    """``entity, rnk, other, similarity``: the ``k`` most alike other entities.

    Ordered by similarity descending, then other ascending (UTF-8 bytes). The
    order comes from whole counts: the squared sine of two profiles' angle is
    a sum of squared cross products, which has no rounding noise to part ties.
    """
    checkpoint_dir(counts.sparkSession)
    dims, keep = len(clean_keywords(keywords)), k + 1
    profile = [f"k{i}" for i in range(dims)]
    largest = F.array_max(F.array(*profile))
    vectors = profile_vectors(counts, keywords)
    vectors = vectors.select("entity", *profile, F.array(*(F.col(c) / largest for c in profile)).alias("dir")).checkpoint()
    points = profile_points(vectors, dims, keep).checkpoint()

    def total(terms) -> Column:
        return sum(terms, F.lit(0.0))

    a, b = [F.col(c) for c in profile], [F.col(f"b.{c}") for c in profile]
    crossed = total((a[i] * b[j] - a[j] * b[i]) ** 2 for i, j in itertools.combinations(range(dims), 2))
    lengths = total(x * x for x in a), total(x * x for x in b)
    pairs = nearby_points(points, dims, keep).select(
        "dir",
        F.explode("b.names").alias("other"),
        (crossed / lengths[1]).alias("apart"),
        (total(x * y for x, y in zip(a, b)) / F.sqrt(lengths[0] * lengths[1])).alias("similarity"),
    )
    nearest = Window.partitionBy("dir").orderBy("apart", "other")
    best = pairs.withColumn("_r", F.row_number().over(nearest)).where(F.col("_r") <= keep)
    others = vectors.select("entity", "dir").join(best, "dir").where(F.col("other") != F.col("entity"))
    ranked = others.withColumn("rnk", F.row_number().over(Window.partitionBy("entity").orderBy("_r")).cast("long"))
    return ranked.where(F.col("rnk") <= k).select("entity", "rnk", "other", "similarity")


def entity_profile_clusters(
    counts: DataFrame, keywords: Sequence[str], k: int = 4, seed: int = 7, max_iter: int = 40
) -> DataFrame:
    """``entity, cluster, <keyword>_weight...``: k-means over keyword emphasis.

    Each entity is its unit profile vector; Spark ML's k-means refines the
    cluster centres over the whole table in repeated distributed passes. No
    entity with a hit gives no rows.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    words = clean_keywords(keywords)
    vec = profile_vectors(counts, keywords)
    udims = [f"u{i}" for i in range(len(words))]
    features = VectorAssembler(inputCols=udims, outputCol="features").transform(vec)
    weights = [F.col(f"u{i}").alias(f"{w}_weight") for i, w in enumerate(words)]
    if features.isEmpty():
        return features.select("entity", F.lit(0).cast("long").alias("cluster"), *weights)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(
        features
    )
    labelled = model.transform(features)
    return labelled.select(
        "entity",
        F.col("cluster").cast("long").alias("cluster"),
        *weights,
    )
