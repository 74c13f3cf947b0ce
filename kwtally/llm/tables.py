"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.sources.storage import fresh_path

# Ids sent whole to every executor at most; a table of so many takes about 80 MB there.
BROADCAST_IDS = 2_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs only its
    running tasks, and no step is computed twice.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_in_place(ids: DataFrame) -> DataFrame:
    """``ids``, a stored table of one narrow column, ready to pick rows of a table with long texts.

    Up to ``BROADCAST_IDS`` ids go to every executor, so the texts stay where
    they are. More ids meet the texts in a shuffle.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``doc_ids``, with all their columns."""
    gone = saved(doc_ids.select("doc_id").distinct(), "documents-left-out")
    return docs.join(joined_in_place(gone), "doc_id", "left_anti").select(docs.columns)
