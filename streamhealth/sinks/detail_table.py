"""A detail table in the session's catalog whose expired days can be dropped."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from streamhealth.sinks.writers import table_identifier


class DetailTable:
    """Detail records partitioned by ``DATE_KEY``, in a new table that this object made.

    Dropping a partition deletes its files. So only a table that was written
    here can be reached: there is no way to name another one.
    """

    def __init__(self, records: DataFrame, prefix: str = "details"):
        self.spark: SparkSession = records.sparkSession
        self.name = f"{table_identifier(prefix)}_{uuid.uuid4().hex}"
        # A busy day is spread over several writers, a quiet one gets a single file.
        rows = records.hint("rebalance", "DATE_KEY")
        rows.write.format("parquet").partitionBy("DATE_KEY").mode("errorifexists").saveAsTable(self.name)

    def records(self) -> DataFrame:
        return self.spark.table(self.name)

    def days(self) -> list[int]:
        """The ``DATE_KEY`` of every partition, as the catalog lists them."""
        names = [row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]
        return sorted(int(name.split("=", 1)[1]) for name in names)

    def drop_expired(self, last_day: dt.date, catch_up: bool = False) -> list[int]:
        """Delete the partition of ``last_day``, with ``catch_up`` also all older ones; returns the days deleted."""
        key = last_day.year * 10000 + last_day.month * 100 + last_day.day
        due = [day for day in self.days() if day == key or (catch_up and day < key)]
        if due:
            parts = ", ".join(f"PARTITION (DATE_KEY = {day})" for day in due)
            self.spark.sql(f"ALTER TABLE {self.name} DROP {parts}")
        return due
