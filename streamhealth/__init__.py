"""streamhealth: availability analytics for video-stream health counters on Spark.

Exports of per-sample success and error counters are rolled up into 15-minute
buckets per stream and location, checked, quarantined when they cannot become
facts, and reported on. Every step is a DataFrame transformation built from
Spark's own functions, so the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
