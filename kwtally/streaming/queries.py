"""Streaming and incremental jobs run over the stored tables.

Sources are the stored Parquet tables read as streams; checkpoints and
output tables go to fresh folders under the session's checkpoint folder.
Each job is run to completion, then started again from its checkpoint to
show that a restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.operators.counts import file_keyword_stats
from kwtally.operators.hits import keyword_filter
from kwtally.plans.corpus_queries import lines
from kwtally.sources.lines import read_table
from kwtally.sources.storage import fresh_path

WINDOWS_SCHEMA = "window_start timestamp, keyword string, cnt long, last_batch long"
RANKING_SCHEMA = "keyword string, rnk long, entity string, cnt long, last_batch long"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """The stored table ``name`` read as a Parquet file stream."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}.parquet")
        .option("maxFilesPerTrigger", 1)
        .parquet(data_dir)
    )
