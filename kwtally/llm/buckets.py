"""Compare the rows that share a bucket, however many share it.

Candidate search puts rows that may match into common buckets. A bucket can
hold most of a table, so large buckets are cut into slices, and every pair of
slices becomes a part of its own: any two rows of a bucket meet in some part,
and no part holds more than about two slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.llm.tables import saved


def compare_in_buckets(
    rows: DataFrame, bucket: str, row_id: str, slice_rows: int, compare: Callable, schema: str
) -> DataFrame:
    """Apply ``compare`` to every part of every bucket with two rows or more.

    ``compare`` takes an Arrow table with the columns of ``rows`` plus
    ``slice`` and ``same_slice`` (whether the part pairs a slice with itself)
    and returns a record batch of ``schema``. Buckets with a single row are
    left out before anything is sent to Python.
    """
    rows = saved(rows, "bucket-rows")
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("bucket_rows")).where("bucket_rows > 1")
    slices = F.ceil(F.col("bucket_rows") / slice_rows).cast("int")
    parts = (
        rows.join(sizes, bucket)
        .withColumn("slices", slices)
        .withColumn("slice", F.pmod(F.xxhash64(row_id), F.col("slices")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("part", F.least("slice", "other") * F.col("slices") + F.greatest("slice", "other"))
        .withColumn("same_slice", F.col("part") % (F.col("slices") + 1) == 0)
        .drop("bucket_rows", "slices", "other")
    )
    parts = parts.repartition(bucket, "part").sortWithinPartitions(bucket, "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, [bucket, "part"]):
            yield compare(part)

    return parts.mapInArrow(search, schema)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Each run of rows with equal ``keys``, from batches sorted by them."""
    import numpy as np

    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        cuts = [0, *changes.tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)
