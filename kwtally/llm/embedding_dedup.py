"""Near-duplicate embeddings, found with binary codes of randomly rotated vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.llm.buckets import compare_in_buckets
from kwtally.llm.graph import connected_components
from kwtally.llm.tables import saved

MIN_COSINE = 0.98
BAND_BITS = 8
MISS_RATE = 1e-5
SLICE_ROWS = 2048


def band_count(min_cosine: float, miss_rate: float = MISS_RATE) -> int:
    """Bands needed so that a pair at ``min_cosine`` shares one but for ``miss_rate``.

    A random hyperplane parts two vectors with probability angle / pi; closer
    pairs are missed far less often.
    """
    same = (1 - math.acos(min_cosine) / math.pi) ** BAND_BITS
    return math.ceil(math.log(miss_rate) / math.log(1 - same)) if same < 1 else 1


def rotation(dimensions: int, number: int = 0) -> np.ndarray:
    """Random orthogonal matrix, the same in every task."""
    normal = np.random.default_rng([number, dimensions]).normal(size=(dimensions, dimensions))
    return np.linalg.qr(normal)[0]


def band_codes(units: np.ndarray, bands: int) -> np.ndarray:
    """Signs of the vectors under further rotations, ``BAND_BITS`` to a band."""
    dimensions = units.shape[1]
    planes = [rotation(dimensions, 1 + i) for i in range(math.ceil(bands * BAND_BITS / dimensions))]
    signs = units @ np.hstack(planes)[:, : bands * BAND_BITS] > 0
    return np.packbits(signs.reshape(len(units), bands, BAND_BITS), axis=2)[:, :, 0]


def linked(units: np.ndarray, min_cosine: float) -> np.ndarray:
    """Boolean matrix of the pairs of unit vectors with at least ``min_cosine``.

    A vector's binary code holds the signs of its rotated components, its
    correction factor the inner product of vector and code. Code product over
    factor is an unbiased estimate of a pair's cosine, and what it can miss is
    bounded by the part of the code that is orthogonal to the vector. Only
    pairs whose bound reaches ``min_cosine`` are computed again in double precision.
    """
    turned = (units @ rotation(units.shape[1])).astype(np.float32)
    codes = np.where(turned > 0, 1, -1).astype(np.float32) / np.float32(math.sqrt(units.shape[1]))
    factor = np.minimum((codes * turned).sum(axis=1, dtype=np.float64), 1)
    slack = math.sqrt(1 - min_cosine**2) * np.sqrt(1 - factor**2)
    least = (min_cosine * factor - slack - 1e-5).astype(np.float32)
    found = np.zeros((len(units), len(units)), bool)
    for at in range(0, len(units), 256):
        i, j = np.nonzero(codes[at : at + 256] @ turned.T >= least[at : at + 256, None])
        i += at
        upper = i < j
        i, j = i[upper], j[upper]
        for k in range(0, len(i), 50_000):
            x, y = i[k : k + 50_000], j[k : k + 50_000]
            close = np.einsum("ij,ij->i", units[x], units[y]) >= min_cosine
            found[x[close], y[close]] = True
    return found | found.T


def links_in_part(part: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """``node, links, root`` for every vector of a part that links with another.

    ``links`` counts the linked rows that no earlier band and no other part of
    the bucket counts; ``root`` is one vector of the part's linked group.
    """
    node = part.column("node").to_numpy()
    units = _matrix(part.column("unit"))
    found = linked(units, min_cosine)
    codes = np.stack(part.column("codes").to_numpy())
    band = part.column("band")[0].as_py()
    counted = found.copy()
    if not part.column("same_slice")[0].as_py():
        cut = part.column("slice").to_numpy()
        counted &= cut[:, None] != cut[None, :]
    for earlier in range(band):
        counted &= codes[:, earlier, None] != codes[None, :, earlier]
    links = counted @ part.column("copies").to_numpy()
    root = np.full(len(node), -1)
    for start in np.flatnonzero(found.any(axis=1)):
        new = np.array([start]) if root[start] < 0 else []
        while len(new):
            root[new] = start
            new = np.flatnonzero(found[new].any(axis=0) & (root < 0))
    has = np.flatnonzero(root >= 0)
    columns = [node[has], links[has].astype(np.int64), node[root[has]]]
    return pa.record_batch([pa.array(c) for c in columns], ["node", "links", "root"])


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Two rows link when their labels are equal and the cosine of their vectors,
    in double precision, is at least ``min_cosine``. ``n_links`` counts the
    rows linked with this one, ``component_id`` is the smallest ``vec_id``
    reachable by links, and ``kept`` marks the rows that carry their own.

    Equal vectors are joined into one first. Signs under random rotations then
    bring close vectors into common buckets; a pair right at ``min_cosine`` is
    missed with probability ``MISS_RATE``, closer pairs practically never.

    Rows link with nothing when label or vector is null, or the vector is
    empty, zero or holds null or non-finite components. Vectors of different
    length don't link. Rows with a null ``vec_id`` are left out; a repeated
    ``vec_id`` gives repeated rows. An empty table gives no rows. Other columns
    are ignored.
    """
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>")
    )
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = rows.where(F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    nodes = saved(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    bands = band_count(min_cosine)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            for d in np.unique(length):
                part = batch.filter(pa.array(length == d))
                units = _matrix(part.column("unit"))
                units /= np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                flat = pa.array(units.ravel())
                ends = pa.array(np.arange(0, units.size + 1, d, dtype=np.int32))
                codes = pa.array(list(band_codes(units, bands).astype(np.int16)), pa.list_(pa.int16()))
                columns = [part.column(c) for c in ("node", "copies", "space")]
                yield pa.record_batch(
                    [*columns, pa.ListArray.from_arrays(ends, flat), codes], ["node", "copies", "space", "unit", "codes"]
                )

    space = F.xxhash64("label", F.size("embedding"))
    placed = nodes.select(
        "node", "copies", space.alias("space"), F.col("embedding").alias("unit"), F.size("embedding").alias("length")
    ).mapInArrow(coded, "node long, copies long, space long, unit array<double>, codes array<short>")
    placed = placed.select("*", F.posexplode("codes").alias("band", "code"))
    found = saved(
        compare_in_buckets(
            placed.withColumn("bucket", F.xxhash64("space", "band", "code")).drop("space", "code"),
            "bucket",
            "node",
            SLICE_ROWS,
            lambda part: links_in_part(part, min_cosine),
            "node long, links long, root long",
        ),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = saved(
        nodes.join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "vector-groups",
    )
    return rows.join(nodes, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def _matrix(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).copy()
