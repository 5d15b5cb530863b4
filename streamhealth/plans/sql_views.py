"""SQL access: expose an export as a view and key it with a SQL statement.

For teams that prefer SQL, the rio local-time keys can be computed by a
statement over a temporary view of the export. It follows the same rules as
the DataFrame path (strict integer text, clock digits only, fixed UTC-5) and
produces the same keys; Catalyst plans both the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamhealth.sources.exports import register_export

# Rio samples with local keys, in Spark SQL over a view named {view}.
RIO_LOCAL_KEYS_SQL = r"""
WITH clocked AS (
  SELECT *,
    CASE WHEN concat(substring(_time, 1, 10), ' ', substring(_time, 12, 5))
              RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}\\z'
         THEN timestampadd(HOUR, {offset},
                try_cast(concat(substring(_time, 1, 10), ' ', substring(_time, 12, 5))
                         AS TIMESTAMP_NTZ))
    END AS local_ts
  FROM {view}
)
SELECT
  component,
  CAST(year(local_ts) * 10000 + month(local_ts) * 100 + dayofmonth(local_ts) AS INT) AS DATE_KEY,
  CAST(hour(local_ts) AS INT) AS HOUR_KEY,
  CAST(minute(local_ts) - minute(local_ts) % 15 AS INT) AS MINUTE_KEY,
  cRegion,
  host,
  CASE WHEN streamID RLIKE '^[+-]?[0-9]+\\z' THEN try_cast(streamID AS BIGINT) END AS streamID,
  CASE WHEN Failures RLIKE '^[+-]?[0-9]+\\z' THEN try_cast(Failures AS BIGINT) END AS ErrorCount,
  CASE WHEN Successes RLIKE '^[+-]?[0-9]+\\z' THEN try_cast(Successes AS BIGINT) END
    AS SuccessCount,
  CASE WHEN successRate RLIKE '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z'
       THEN try_cast(successRate AS DOUBLE) END AS SuccessRate,
  _time AS timestamp
FROM clocked
"""


def rio_local_keys_sql(
    spark: SparkSession, export: DataFrame, view: str = "rio_export_samples", offset_hours: int = -5
) -> DataFrame:
    """Register ``export`` as ``view`` and key its samples in local time with SQL."""
    register_export(export, view)
    return spark.sql(RIO_LOCAL_KEYS_SQL.format(view=view, offset=int(offset_hours)))
