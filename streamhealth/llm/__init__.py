"""Preparing text, page and vector collections for training language models.

Classifiers (``quality``, ``language``, ``toxicity``), near-duplicate removal
(``similar_sets``), source mixing (``mixing``), sharding (``shards``), token
ids (``tokens``), web archives (``warc``) and vector search (``metric_tree``,
``kmeans_tree``). ``queries`` applies each to whole stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's tasks travel with the task, so executors need
# no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
