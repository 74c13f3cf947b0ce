"""Preparing text corpora for language-model training, on Spark.

Token counts, a quality classifier, web archives with a capture index,
near-duplicate search over embeddings and texts, source mixing, benchmark
decontamination, boilerplate removal, searches for secrets and personal data,
conversation repair, URL filtering and phrase mining. Each module holds one operator; ``queries`` applies them to stored
tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks carry this package's functions with them, so executors need no copy of it.
register_pickle_by_value(sys.modules[__name__])
