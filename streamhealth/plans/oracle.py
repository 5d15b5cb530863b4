"""Independent DuckDB statements of what the jobs compute.

These are used by the test suite as a second, SQL-only statement of each
rollup over the same stored tables (registered as views under their table
names). They restate the rules from scratch rather than calling the library,
so a disagreement points at a real bug in one of them.
"""

from __future__ import annotations

# Strict integer text: optional sign and ASCII digits only.
INT_RE = "[+-]?[0-9]+"
# Plain decimal text.
DEC_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
# UTC sample time text.
UTC_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?( UTC|Z)"
# The rio clock: characters 1-10 and 12-16 joined by a space.
CLOCK_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{INT_RE}') THEN try_cast({col} AS BIGINT) END"


def _dec(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{DEC_RE}') THEN try_cast({col} AS DOUBLE) END"


def _keys(ts: str) -> str:
    return (
        f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER) AS DATE_KEY, "
        f"CAST(hour({ts}) AS INTEGER) AS HOUR_KEY, "
        f"CAST(minute({ts}) - minute({ts}) % 15 AS INTEGER) AS MINUTE_KEY"
    )


# Linear samples with a usable title: UTC time, typed counts, version key, bucket keys.
LINEAR_SAMPLES_SQL = f"""
linear_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(sample_time, '{UTC_RE}')
         THEN try_cast(substr(sample_time, 1, 10) || ' ' || substr(sample_time, 12, 8) AS TIMESTAMP)
    END AS ts,
    {_int('success_count')} AS err,
    {_int('total')} AS tot,
    {_dec('availability_pct')} AS pct,
    CASE WHEN component = 'pillar' THEN version ELSE '' END AS ver,
    {_int('right(title, 19)')} AS sid
  FROM linear_export
  WHERE length(title) >= 20
),
linear_samples AS (
  SELECT *, {_keys('ts')} FROM linear_parsed
)"""

# Linear rollup groups of every component with their first reject reason.
LINEAR_GROUPS_SQL = f"""
{LINEAR_SAMPLES_SQL},
linear_groups_raw AS (
  SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title, facility, region, host, ver AS VERSION,
         any_value(sid) AS STREAM_ID,
         CAST(sum(err) AS BIGINT) AS ERROR_COUNT,
         CAST(sum(tot) AS BIGINT) AS TOTAL_COUNT,
         count(*) AS input_rows
  FROM linear_samples
  GROUP BY component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title, facility, region, host, ver
),
linear_groups AS (
  SELECT *,
    CASE WHEN DATE_KEY IS NULL OR HOUR_KEY IS NULL OR MINUTE_KEY IS NULL THEN 'bad_time'
         WHEN STREAM_ID IS NULL THEN 'bad_stream_id'
         WHEN ERROR_COUNT IS NULL OR TOTAL_COUNT IS NULL THEN 'null_count'
         WHEN TOTAL_COUNT = 0 THEN 'zero_total' END AS reject_reason
  FROM linear_groups_raw
)"""


def linear_facts_sql(component: str, metric: str) -> str:
    """Facts of one linear component in the stored 12-column layout."""
    return f"""
WITH {LINEAR_GROUPS_SQL.strip()}
SELECT DATE_KEY, HOUR_KEY, MINUTE_KEY, title AS STREAM_NAME, STREAM_ID, facility AS FACILITY,
       region AS REGION, ERROR_COUNT, TOTAL_COUNT,
       (TOTAL_COUNT - ERROR_COUNT) / TOTAL_COUNT * 100 AS {metric}, host AS HOST, VERSION
FROM linear_groups
WHERE reject_reason IS NULL AND component = '{component}'
"""


LINEAR_JOB_SQL = linear_facts_sql("edgecache", "AVAILABILITY")
PILLAR_JOB_SQL = linear_facts_sql("pillar", "ERROR_FREE")

LINEAR_REJECTS_SQL = f"""
WITH {LINEAR_GROUPS_SQL.strip()}
SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title AS STREAM_NAME, STREAM_ID,
       facility AS FACILITY, region AS REGION, host AS HOST, VERSION, ERROR_COUNT, TOTAL_COUNT,
       input_rows, reject_reason
FROM linear_groups WHERE reject_reason IS NOT NULL
"""

# Rio samples: unshifted clock, local keys at UTC-5, typed ids, counts and rate.
RIO_SAMPLES_SQL = f"""
rio_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(_time, 1, 10) || ' ' || substr(_time, 12, 5), '{CLOCK_RE}')
         THEN try_cast(substr(_time, 1, 10) || ' ' || substr(_time, 12, 5) || ':00' AS TIMESTAMP)
    END AS clock_utc,
    {_int('streamID')} AS STREAM_ID,
    {_int('Failures')} AS err,
    {_int('Successes')} AS succ,
    {_dec('successRate')} AS rate
  FROM rio_export
),
rio_samples AS (
  SELECT *, clock_utc - INTERVAL 5 HOUR AS local_ts,
         {_keys('clock_utc - INTERVAL 5 HOUR')}
  FROM rio_parsed
)"""

RIO_GROUPS_SQL = f"""
{RIO_SAMPLES_SQL},
rio_groups_raw AS (
  SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, cRegion AS REGION, host AS HOST, STREAM_ID,
         CAST(sum(err) AS BIGINT) AS ERROR_COUNT,
         CAST(sum(succ) AS BIGINT) AS SUCCESS_COUNT,
         sum(rate) * 100 AS SUCCESS_RATE,
         count(*) AS input_rows
  FROM rio_samples
  GROUP BY component, DATE_KEY, HOUR_KEY, MINUTE_KEY, cRegion, host, STREAM_ID
),
rio_groups AS (
  SELECT *,
    CASE WHEN DATE_KEY IS NULL OR HOUR_KEY IS NULL OR MINUTE_KEY IS NULL THEN 'bad_time'
         WHEN STREAM_ID IS NULL THEN 'bad_stream_id'
         WHEN ERROR_COUNT IS NULL OR SUCCESS_COUNT IS NULL OR SUCCESS_RATE IS NULL THEN 'null_count'
    END AS reject_reason
  FROM rio_groups_raw
)"""

RIO_JOB_SQL = f"""
WITH {RIO_GROUPS_SQL.strip()}
SELECT DATE_KEY, HOUR_KEY, MINUTE_KEY, REGION, HOST, STREAM_ID, ERROR_COUNT, SUCCESS_COUNT,
       SUCCESS_RATE
FROM rio_groups WHERE reject_reason IS NULL AND component = 'recorder'
"""

RIO_REJECTS_SQL = f"""
WITH {RIO_GROUPS_SQL.strip()}
SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, REGION, HOST, STREAM_ID, ERROR_COUNT,
       SUCCESS_COUNT, SUCCESS_RATE, input_rows, reject_reason
FROM rio_groups WHERE reject_reason IS NOT NULL
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


def _ratio(t: str, e: str) -> str:
    return f"CASE WHEN {t} <> 0 THEN ({t} - {e}) / {t} * 100 END"


LINEAR_SENTINEL_FACTS_SQL = f"""
{_with(LINEAR_GROUPS_SQL)}
SELECT
  CASE WHEN reject_reason IS NULL THEN DATE_KEY ELSE 0 END AS DATE_KEY,
  CASE WHEN reject_reason IS NULL THEN HOUR_KEY ELSE 0 END AS HOUR_KEY,
  CASE WHEN reject_reason IS NULL THEN MINUTE_KEY ELSE 0 END AS MINUTE_KEY,
  CASE WHEN reject_reason IS NULL THEN title ELSE '' END AS STREAM_NAME,
  CASE WHEN reject_reason IS NULL THEN STREAM_ID ELSE 0 END AS STREAM_ID,
  CASE WHEN reject_reason IS NULL THEN facility ELSE '' END AS FACILITY,
  CASE WHEN reject_reason IS NULL THEN region ELSE '' END AS REGION,
  CASE WHEN reject_reason IS NULL THEN ERROR_COUNT ELSE 0 END AS ERROR_COUNT,
  CASE WHEN reject_reason IS NULL THEN TOTAL_COUNT ELSE 0 END AS TOTAL_COUNT,
  CASE WHEN reject_reason IS NULL THEN (TOTAL_COUNT - ERROR_COUNT) / TOTAL_COUNT * 100
       ELSE 0.0 END AS AVAILABILITY,
  CASE WHEN reject_reason IS NULL THEN host ELSE '' END AS HOST,
  CASE WHEN reject_reason IS NULL THEN VERSION ELSE '' END AS VERSION
FROM linear_groups WHERE component = 'edgecache'
"""

_LINEAR_RAW_CTE = """
linear_raw AS (
  SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title AS STREAM_NAME, sid AS STREAM_ID,
         facility AS FACILITY, region AS REGION, host AS HOST, err AS ERROR_COUNT,
         tot AS TOTAL_COUNT, pct AS ERROR_FREE, sample_time AS TIMESTAMP, ver AS VERSION,
         CASE WHEN DATE_KEY IS NULL THEN 'bad_time'
              WHEN sid IS NULL THEN 'bad_stream_id'
              WHEN err IS NULL OR tot IS NULL THEN 'null_count'
              WHEN pct IS NULL THEN 'null_metric' END AS reject_reason
  FROM linear_samples
)"""

LINEAR_RAW_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _LINEAR_RAW_CTE)}
SELECT * FROM linear_raw
"""

LINEAR_RAW_SINK_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _LINEAR_RAW_CTE)}
SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, STREAM_NAME, STREAM_ID, FACILITY, REGION,
       ERROR_COUNT, TOTAL_COUNT, HOST, ERROR_FREE, TIMESTAMP, VERSION
FROM linear_raw WHERE reject_reason IS NULL
"""

_RIO_RAW_CTE = """
rio_raw AS (
  SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, cRegion AS REGION, host AS HOST, STREAM_ID,
         err AS ERROR_COUNT, succ AS SUCCESS_COUNT, rate * 100 AS SUCCESS_RATE, _time AS TIMESTAMP,
         CASE WHEN DATE_KEY IS NULL THEN 'bad_time'
              WHEN STREAM_ID IS NULL THEN 'bad_stream_id'
              WHEN err IS NULL OR succ IS NULL THEN 'null_count'
              WHEN rate IS NULL THEN 'null_metric' END AS reject_reason
  FROM rio_samples
)"""

RIO_RAW_SQL = f"""
{_with(RIO_SAMPLES_SQL, _RIO_RAW_CTE)}
SELECT * FROM rio_raw
"""

RIO_RAW_SINK_SQL = f"""
{_with(RIO_SAMPLES_SQL, _RIO_RAW_CTE)}
SELECT * EXCLUDE (reject_reason) FROM rio_raw WHERE reject_reason IS NULL
"""

LINEAR_CSV_SCAN_SQL = f"""
SELECT source_file, component, arrived_at, sample_time, title, facility, region, host, version,
       {_int('success_count')} AS success_count, {_int('total')} AS total,
       {_dec('availability_pct')} AS availability
FROM linear_export
"""

RIO_CSV_SCAN_SQL = f"""
SELECT source_file, component, arrived_at, _time, cRegion, host,
       {_int('streamID')} AS streamID, {_int('Failures')} AS Failures,
       {_int('Successes')} AS Successes, {_dec('successRate')} AS successRate
FROM rio_export
"""

_FACT_COLS = (
    "component, DATE_KEY, HOUR_KEY, MINUTE_KEY, STREAM_NAME, STREAM_ID, FACILITY, REGION, "
    "ERROR_COUNT, TOTAL_COUNT, ERROR_FREE, HOST, VERSION"
)
_PLACEHOLDER = (
    "(DATE_KEY = 0 AND STREAM_ID = 0 AND STREAM_NAME = '' AND FACILITY = '' AND REGION = '' "
    "AND HOST = '' AND VERSION = '')"
)
_CLEAN_CTE = f"""
clean AS (
  SELECT DISTINCT {_FACT_COLS} FROM fact_history WHERE NOT coalesce({_PLACEHOLDER}, false)
)"""

FACT_HISTORY_DEDUP_SQL = f"""
{_with(_CLEAN_CTE)}
SELECT * FROM clean
"""

FACT_BUCKET_MERGE_SQL = f"""
{_with(_CLEAN_CTE)}
SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, STREAM_NAME, STREAM_ID, FACILITY, REGION,
       CAST(sum(ERROR_COUNT) AS BIGINT) AS ERROR_COUNT, CAST(sum(TOTAL_COUNT) AS BIGINT) AS TOTAL_COUNT,
       {_ratio('sum(TOTAL_COUNT)', 'sum(ERROR_COUNT)')} AS ERROR_FREE, HOST, VERSION,
       count(*) AS merged_rows
FROM clean
GROUP BY component, DATE_KEY, HOUR_KEY, MINUTE_KEY, STREAM_NAME, STREAM_ID, FACILITY, REGION,
         HOST, VERSION
"""

HISTORY_STREAM_DAILY_SQL = f"""
{_with(_CLEAN_CTE)}
SELECT component, DATE_KEY, STREAM_ID, CAST(sum(ERROR_COUNT) AS BIGINT) AS ERROR_COUNT,
       CAST(sum(TOTAL_COUNT) AS BIGINT) AS TOTAL_COUNT,
       {_ratio('sum(TOTAL_COUNT)', 'sum(ERROR_COUNT)')} AS availability,
       count(DISTINCT (HOUR_KEY, MINUTE_KEY)) AS buckets
FROM clean GROUP BY component, DATE_KEY, STREAM_ID
"""

HISTORY_COMPONENT_DAILY_SQL = f"""
WITH counted AS (
  SELECT {_FACT_COLS}, count(*) AS copies FROM fact_history
  WHERE NOT coalesce({_PLACEHOLDER}, false)
  GROUP BY ALL
),
ph AS (
  SELECT component, count(*) FILTER (WHERE coalesce({_PLACEHOLDER}, false)) AS placeholder_rows
  FROM fact_history GROUP BY component
)
SELECT c.component, DATE_KEY, count(*) AS fact_rows, CAST(sum(copies - 1) AS BIGINT) AS repeat_rows,
       count(DISTINCT STREAM_ID) AS streams, CAST(sum(ERROR_COUNT) AS BIGINT) AS ERROR_COUNT,
       CAST(sum(TOTAL_COUNT) AS BIGINT) AS TOTAL_COUNT,
       {_ratio('sum(TOTAL_COUNT)', 'sum(ERROR_COUNT)')} AS availability,
       any_value(ph.placeholder_rows) AS placeholder_rows
FROM counted c JOIN ph USING (component)
GROUP BY c.component, DATE_KEY
"""

_ALL_FACTS_CTE = """
all_facts AS (
  SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title AS STREAM_NAME, STREAM_ID,
         facility AS FACILITY, region AS REGION, ERROR_COUNT, TOTAL_COUNT,
         (TOTAL_COUNT - ERROR_COUNT) / TOTAL_COUNT * 100 AS ERROR_FREE, host AS HOST, VERSION
  FROM linear_groups WHERE reject_reason IS NULL
)"""

FACT_UPSERT_SQL = f"""
{_with(LINEAR_GROUPS_SQL, _ALL_FACTS_CTE)}
SELECT {_FACT_COLS} FROM fact_history h
WHERE NOT EXISTS (
  SELECT 1 FROM all_facts n
  WHERE n.component IS NOT DISTINCT FROM h.component AND n.DATE_KEY IS NOT DISTINCT FROM h.DATE_KEY
    AND n.HOUR_KEY IS NOT DISTINCT FROM h.HOUR_KEY AND n.MINUTE_KEY IS NOT DISTINCT FROM h.MINUTE_KEY
    AND n.STREAM_NAME IS NOT DISTINCT FROM h.STREAM_NAME AND n.FACILITY IS NOT DISTINCT FROM h.FACILITY
    AND n.REGION IS NOT DISTINCT FROM h.REGION AND n.HOST IS NOT DISTINCT FROM h.HOST
    AND n.VERSION IS NOT DISTINCT FROM h.VERSION)
UNION ALL
SELECT {_FACT_COLS} FROM all_facts
"""

EXPORT_DEDUP_SQL = """
SELECT source_file, component, arrived_at, sample_time, title, facility, region, host, version,
       success_count, total, availability_pct
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY component, sample_time, title, facility, region, host, version, success_count,
                 total, availability_pct
    ORDER BY arrived_at, source_file) AS rn
  FROM linear_export)
WHERE rn = 1
"""

RESTATED_BUCKETS_SQL = f"""
{_with(LINEAR_GROUPS_SQL)},
per_file AS (
  SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title, facility, region, host, ver AS VERSION,
         source_file, min(arrived_at) AS arrived, CAST(sum(err) AS BIGINT) AS fe,
         CAST(sum(tot) AS BIGINT) AS ft
  FROM linear_samples GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title, facility, region, host, VERSION
      ORDER BY arrived, source_file) AS rn,
    count(*) OVER (
      PARTITION BY component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title, facility, region, host, VERSION
    ) AS files
  FROM per_file
)
SELECT g.component, g.DATE_KEY, g.HOUR_KEY, g.MINUTE_KEY, g.title AS STREAM_NAME, g.STREAM_ID,
       g.facility AS FACILITY, g.region AS REGION, g.host AS HOST, g.VERSION, r.files,
       r.source_file AS first_file, r.fe AS first_error_count, r.ft AS first_total_count,
       g.ERROR_COUNT, g.TOTAL_COUNT
FROM linear_groups g JOIN ranked r
  ON r.rn = 1 AND g.component IS NOT DISTINCT FROM r.component
  AND g.DATE_KEY IS NOT DISTINCT FROM r.DATE_KEY AND g.HOUR_KEY IS NOT DISTINCT FROM r.HOUR_KEY
  AND g.MINUTE_KEY IS NOT DISTINCT FROM r.MINUTE_KEY AND g.title IS NOT DISTINCT FROM r.title
  AND g.facility IS NOT DISTINCT FROM r.facility AND g.region IS NOT DISTINCT FROM r.region
  AND g.host IS NOT DISTINCT FROM r.host AND g.VERSION IS NOT DISTINCT FROM r.VERSION
WHERE g.reject_reason IS NULL AND r.files >= 2
"""

_FILE_HOUR = (
    "try_cast(regexp_extract(regexp_extract(source_file, '[^/]*$'), "
    "'([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})', 1) || '-' || "
    "regexp_extract(regexp_extract(source_file, '[^/]*$'), "
    "'([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})', 2) || '-' || "
    "regexp_extract(regexp_extract(source_file, '[^/]*$'), "
    "'([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})', 3) || ' ' || "
    "regexp_extract(regexp_extract(source_file, '[^/]*$'), "
    "'([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})', 4) || ':00:00' AS TIMESTAMP)"
)

_TIMED_CTE = f"""
timed AS (
  SELECT 'linear' AS family, source_file, component, arrived_at, sample_time,
         CASE WHEN regexp_full_match(sample_time, '{UTC_RE}')
              THEN try_cast(substr(sample_time, 1, 10) || ' ' || substr(sample_time, 12, 8) AS TIMESTAMP)
         END AS sample_at,
         {_FILE_HOUR} AS file_hour
  FROM linear_export
  UNION ALL
  SELECT 'rio', source_file, component, arrived_at, _time,
         CASE WHEN regexp_full_match(substr(_time, 1, 10) || ' ' || substr(_time, 12, 5), '{CLOCK_RE}')
              THEN try_cast(substr(_time, 1, 10) || ' ' || substr(_time, 12, 5) || ':00' AS TIMESTAMP)
         END,
         {_FILE_HOUR}
  FROM rio_export
)"""

LATE_ROWS_SQL = f"""
{_with(_TIMED_CTE)}
SELECT family, source_file, component, sample_time, file_hour,
       CAST(floor((epoch(file_hour) - epoch(sample_at)) / 60) AS BIGINT) AS lateness_minutes
FROM timed WHERE sample_at < file_hour
"""

EXPORT_FILE_AUDIT_SQL = f"""
{_with(_TIMED_CTE)}
SELECT family, source_file, min(component) AS component, min(arrived_at) AS arrived_at,
       min(file_hour) AS file_hour, count(*) AS rows,
       count(*) FILTER (WHERE sample_at IS NULL) AS bad_time_rows,
       min(sample_at) AS min_sample_time, max(sample_at) AS max_sample_time,
       count(*) FILTER (WHERE sample_at < file_hour) AS late_rows
FROM timed GROUP BY family, source_file
"""

REJECT_REASON_SUMMARY_SQL = f"""
{_with(LINEAR_GROUPS_SQL, RIO_GROUPS_SQL)}
SELECT 'linear' AS family, component, reject_reason, count(*) AS groups,
       CAST(sum(input_rows) AS BIGINT) AS input_rows
FROM linear_groups WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'rio', component, reject_reason, count(*), CAST(sum(input_rows) AS BIGINT)
FROM rio_groups WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

DAILY_COMPONENT_SUMMARY_SQL = f"""
{_with(LINEAR_GROUPS_SQL, RIO_GROUPS_SQL)}
SELECT 'linear' AS family, component, DATE_KEY,
       count(*) FILTER (WHERE reject_reason IS NULL) AS facts,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_groups,
       CAST(coalesce(sum(ERROR_COUNT) FILTER (WHERE reject_reason IS NULL), 0) AS BIGINT) AS error_count,
       CAST(coalesce(sum(TOTAL_COUNT) FILTER (WHERE reject_reason IS NULL), 0) AS BIGINT)
         AS observation_count
FROM linear_groups GROUP BY component, DATE_KEY
UNION ALL
SELECT 'rio', component, DATE_KEY,
       count(*) FILTER (WHERE reject_reason IS NULL),
       count(*) FILTER (WHERE reject_reason IS NOT NULL),
       CAST(coalesce(sum(ERROR_COUNT) FILTER (WHERE reject_reason IS NULL), 0) AS BIGINT),
       CAST(coalesce(sum(ERROR_COUNT + SUCCESS_COUNT) FILTER (WHERE reject_reason IS NULL), 0) AS BIGINT)
FROM rio_groups GROUP BY component, DATE_KEY
"""

FACT_RECONCILE_SQL = f"""
{_with(LINEAR_GROUPS_SQL)},
inp AS (
  SELECT component, DATE_KEY, coalesce(sum(err), 0) AS ie, coalesce(sum(tot), 0) AS it
  FROM linear_samples WHERE ts IS NOT NULL GROUP BY ALL
),
outp AS (
  SELECT component, DATE_KEY,
    coalesce(sum(ERROR_COUNT) FILTER (WHERE reject_reason IS NULL), 0) AS fe,
    coalesce(sum(coalesce(ERROR_COUNT, 0)) FILTER (WHERE reject_reason IS NOT NULL), 0) AS re,
    coalesce(sum(TOTAL_COUNT) FILTER (WHERE reject_reason IS NULL), 0) AS ft,
    coalesce(sum(coalesce(TOTAL_COUNT, 0)) FILTER (WHERE reject_reason IS NOT NULL), 0) AS rt
  FROM linear_groups WHERE DATE_KEY IS NOT NULL GROUP BY ALL
)
SELECT i.component, i.DATE_KEY, CAST(ie AS BIGINT) AS input_error_count,
       CAST(coalesce(fe, 0) AS BIGINT) AS fact_error_count,
       CAST(coalesce(re, 0) AS BIGINT) AS rejected_error_count,
       CAST(it AS BIGINT) AS input_total_count, CAST(coalesce(ft, 0) AS BIGINT) AS fact_total_count,
       CAST(coalesce(rt, 0) AS BIGINT) AS rejected_total_count,
       ie = coalesce(fe, 0) + coalesce(re, 0) AND it = coalesce(ft, 0) + coalesce(rt, 0) AS balanced
FROM inp i LEFT JOIN outp o ON i.component = o.component AND i.DATE_KEY = o.DATE_KEY
"""

_VALID_LINEAR_CTE = """
valid AS (
  SELECT *, sid AS STREAM_ID FROM linear_samples
  WHERE ts IS NOT NULL AND sid IS NOT NULL AND err IS NOT NULL AND tot IS NOT NULL
)"""


def _valid_linear_agg(keys: str, extra: str = "") -> str:
    return f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE)}
SELECT {keys}, {extra}CAST(sum(err) AS BIGINT) AS ERROR_COUNT, CAST(sum(tot) AS BIGINT) AS TOTAL_COUNT,
       {_ratio('sum(tot)', 'sum(err)')} AS availability
FROM valid GROUP BY {keys}
"""


STREAM_DAILY_AVAILABILITY_SQL = _valid_linear_agg("component, DATE_KEY, STREAM_ID")
STREAM_HOURLY_AVAILABILITY_SQL = _valid_linear_agg("component, DATE_KEY, HOUR_KEY, STREAM_ID")
FACILITY_REGION_AVAILABILITY_SQL = _valid_linear_agg(
    "component, DATE_KEY, facility, region", "count(DISTINCT STREAM_ID) AS streams, "
)

HOST_DAILY_ERRORS_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE)},
h AS (SELECT DATE_KEY, host, CAST(sum(err) AS BIGINT) AS ERROR_COUNT,
             CAST(sum(tot) AS BIGINT) AS TOTAL_COUNT FROM valid GROUP BY ALL)
SELECT *, CASE WHEN sum(ERROR_COUNT) OVER (PARTITION BY DATE_KEY) <> 0
               THEN ERROR_COUNT / sum(ERROR_COUNT) OVER (PARTITION BY DATE_KEY) END AS error_share
FROM h
"""

PILLAR_VERSION_AVAILABILITY_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE)},
v AS (SELECT DATE_KEY, version, CAST(sum(err) AS BIGINT) AS ERROR_COUNT,
             CAST(sum(tot) AS BIGINT) AS TOTAL_COUNT
      FROM valid WHERE component = 'pillar' GROUP BY ALL)
SELECT *, {_ratio('TOTAL_COUNT', 'ERROR_COUNT')} AS availability,
       CASE WHEN sum(TOTAL_COUNT) OVER (PARTITION BY DATE_KEY) <> 0
            THEN TOTAL_COUNT / sum(TOTAL_COUNT) OVER (PARTITION BY DATE_KEY) END AS observation_share
FROM v
"""

WORST_STREAMS_DAILY_SQL = f"""
WITH d AS ({STREAM_DAILY_AVAILABILITY_SQL.strip()}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY component, DATE_KEY
                ORDER BY ERROR_COUNT DESC, STREAM_ID) AS INTEGER) AS rank FROM d)
SELECT component, DATE_KEY, rank, STREAM_ID, ERROR_COUNT, TOTAL_COUNT, availability
FROM r WHERE rank <= 5
"""

LOW_AVAILABILITY_BUCKETS_SQL = f"""
{_with(LINEAR_GROUPS_SQL, _ALL_FACTS_CTE)}
SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, STREAM_NAME, STREAM_ID, FACILITY, REGION, HOST,
       VERSION, ERROR_COUNT, TOTAL_COUNT, ERROR_FREE
FROM all_facts WHERE ERROR_FREE < 99.0
"""

_BUCKETS_CTE = """
b AS (
  SELECT component, STREAM_ID,
         CAST(ts AS DATE) + to_hours(HOUR_KEY) + to_minutes(MINUTE_KEY) AS bucket,
         CAST(sum(err) AS BIGINT) AS e, CAST(sum(tot) AS BIGINT) AS t
  FROM valid GROUP BY ALL
)"""

OUTAGE_RUNS_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE, _BUCKETS_CTE)},
bad AS (
  SELECT *, CAST(epoch(bucket) / 900 AS BIGINT)
            - row_number() OVER (PARTITION BY component, STREAM_ID ORDER BY bucket) AS grp
  FROM b WHERE t > 0 AND (t - e) / t * 100 < 95.0
)
SELECT component, STREAM_ID, min(bucket) AS run_start, max(bucket) + INTERVAL 15 MINUTE AS run_end,
       count(*) AS buckets, CAST(sum(e) AS BIGINT) AS ERROR_COUNT, CAST(sum(t) AS BIGINT) AS TOTAL_COUNT
FROM bad GROUP BY component, STREAM_ID, grp
"""

ROLLING_HOUR_AVAILABILITY_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE, _BUCKETS_CTE)}
SELECT x.component, x.STREAM_ID, x.bucket AS bucket_start,
       CAST(sum(y.e) AS BIGINT) AS hour_error_count, CAST(sum(y.t) AS BIGINT) AS hour_total_count,
       {_ratio('sum(y.t)', 'sum(y.e)')} AS hour_availability
FROM b x JOIN b y ON x.component = y.component AND x.STREAM_ID = y.STREAM_ID
  AND y.bucket > x.bucket - INTERVAL 1 HOUR AND y.bucket <= x.bucket
GROUP BY x.component, x.STREAM_ID, x.bucket
"""

BUCKET_COVERAGE_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE)}
SELECT component, STREAM_ID, DATE_KEY, CAST(count(DISTINCT (HOUR_KEY, MINUTE_KEY)) AS INTEGER) AS buckets,
       CAST(96 - count(DISTINCT (HOUR_KEY, MINUTE_KEY)) AS INTEGER) AS missing_buckets
FROM valid GROUP BY ALL
"""

STREAM_DIRECTORY_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE)},
timed AS (
  SELECT *, ts + to_microseconds(CAST(rpad(regexp_extract(sample_time, '\\.([0-9]{{1,6}})', 1), 6, '0')
         AS BIGINT)) AS instant
  FROM valid
),
cur AS (
  SELECT STREAM_ID, title, facility, region, row_number() OVER (PARTITION BY STREAM_ID
         ORDER BY instant DESC, title NULLS LAST, facility NULLS LAST, region NULLS LAST) AS rn
  FROM timed
),
agg AS (
  SELECT STREAM_ID, min(instant) AS first_seen, max(instant) AS last_seen,
         count(DISTINCT component) AS components, count(*) AS rows
  FROM timed GROUP BY STREAM_ID
)
SELECT a.STREAM_ID, c.title, c.facility, c.region, first_seen, last_seen, components, rows
FROM agg a JOIN cur c ON a.STREAM_ID = c.STREAM_ID AND c.rn = 1
"""

_VALID_RIO_CTE = """
vrio AS (
  SELECT * FROM rio_samples
  WHERE local_ts IS NOT NULL AND STREAM_ID IS NOT NULL AND err IS NOT NULL AND succ IS NOT NULL
)"""

RIO_TRUE_SUCCESS_RATE_SQL = f"""
{_with(RIO_SAMPLES_SQL, _VALID_RIO_CTE)}
SELECT component, DATE_KEY, STREAM_ID, CAST(sum(err) AS BIGINT) AS ERROR_COUNT,
       CAST(sum(succ) AS BIGINT) AS SUCCESS_COUNT,
       CASE WHEN sum(err) + sum(succ) <> 0 THEN sum(succ) / (sum(err) + sum(succ)) * 100 END
         AS success_rate,
       sum(rate) * 100 AS summed_rate
FROM vrio GROUP BY ALL
"""

RIO_HOST_DAILY_SQL = f"""
{_with(RIO_SAMPLES_SQL, _VALID_RIO_CTE)}
SELECT component, DATE_KEY, cRegion, host, count(DISTINCT STREAM_ID) AS streams,
       CAST(sum(err) AS BIGINT) AS ERROR_COUNT, CAST(sum(succ) AS BIGINT) AS SUCCESS_COUNT,
       CASE WHEN sum(err) + sum(succ) <> 0 THEN sum(succ) / (sum(err) + sum(succ)) * 100 END
         AS success_rate
FROM vrio GROUP BY ALL
"""

INTERRUPTED_LOADS_SQL = """
SELECT source_file, family, component, attempts, status AS last_status, started_at AS last_started_at
FROM (
  SELECT *, count(*) OVER (PARTITION BY source_file) AS attempts,
         count(*) FILTER (WHERE status = 'done') OVER (PARTITION BY source_file) AS done,
         row_number() OVER (PARTITION BY source_file ORDER BY started_at DESC, load_id DESC) AS rn
  FROM loaded_files)
WHERE rn = 1 AND done = 0
"""

_FILES_CTE = f"""
files AS (
  SELECT DISTINCT 'linear' AS family, source_file, component, arrived_at, {_FILE_HOUR} AS file_hour
  FROM linear_export
  UNION
  SELECT DISTINCT 'rio', source_file, component, arrived_at, {_FILE_HOUR} FROM rio_export
)"""

LOAD_LATENCY_SQL = f"""
{_with(_FILES_CTE)},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY started_at, load_id) AS rn
    FROM loaded_files WHERE status = 'done') WHERE rn = 1
),
arr AS (SELECT family, source_file, min(arrived_at) AS arrived_at FROM files GROUP BY ALL)
SELECT f.family, f.component, CAST(f.started_at AS DATE) AS load_date, count(*) AS files,
       avg((epoch(f.started_at) - epoch(a.arrived_at)) / 60) AS avg_wait_minutes,
       max((epoch(f.started_at) - epoch(a.arrived_at)) / 60) AS max_wait_minutes,
       avg((epoch(f.finished_at) - epoch(f.started_at)) / 60) AS avg_run_minutes
FROM firsts f JOIN arr a ON f.family = a.family AND f.source_file = a.source_file
GROUP BY ALL
"""

EXPORT_ARRIVAL_DELAY_SQL = f"""
{_with(_FILES_CTE)}
SELECT family, component, CAST(file_hour AS DATE) AS file_date, count(*) AS files,
       avg((epoch(arrived_at) - epoch(file_hour + INTERVAL 1 HOUR)) / 60) AS avg_delay_minutes,
       max((epoch(arrived_at) - epoch(file_hour + INTERVAL 1 HOUR)) / 60) AS max_delay_minutes
FROM files GROUP BY ALL
"""

MISSING_EXPORT_HOURS_SQL = f"""
{_with(_FILES_CTE)},
comps AS (SELECT DISTINCT family, component FROM files),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-01 00:00:00',
                                        TIMESTAMP '2026-03-28 23:00:00', INTERVAL 1 HOUR)) AS hour_start)
SELECT c.family, c.component, h.hour_start FROM comps c, hours h
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.family = c.family AND f.component = c.component
                  AND f.file_hour = h.hour_start)
"""

LINEAR_INCREMENTAL_LOAD_SQL = f"""
WITH {LINEAR_SAMPLES_SQL.strip().replace('FROM linear_export', 'FROM (SELECT * FROM linear_export WHERE source_file NOT IN (SELECT source_file FROM loaded_files WHERE status = ' + "'done'" + '))')},
g AS (
  SELECT source_file, component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title, facility, region, host,
         ver AS VERSION, any_value(sid) AS STREAM_ID, CAST(sum(err) AS BIGINT) AS ERROR_COUNT,
         CAST(sum(tot) AS BIGINT) AS TOTAL_COUNT
  FROM linear_samples GROUP BY source_file, component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title,
       facility, region, host, ver
)
SELECT source_file, component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title AS STREAM_NAME, STREAM_ID,
       facility AS FACILITY, region AS REGION, ERROR_COUNT, TOTAL_COUNT,
       (TOTAL_COUNT - ERROR_COUNT) / TOTAL_COUNT * 100 AS ERROR_FREE, host AS HOST, VERSION
FROM g WHERE DATE_KEY IS NOT NULL AND STREAM_ID IS NOT NULL AND ERROR_COUNT IS NOT NULL
  AND TOTAL_COUNT IS NOT NULL AND TOTAL_COUNT <> 0
"""

RIO_INCREMENTAL_LOAD_SQL = f"""
WITH {RIO_SAMPLES_SQL.strip().replace('FROM rio_export', 'FROM (SELECT * FROM rio_export WHERE source_file NOT IN (SELECT source_file FROM loaded_files WHERE status = ' + "'done'" + '))')}
SELECT source_file, component, DATE_KEY, HOUR_KEY, MINUTE_KEY, cRegion AS REGION, host AS HOST,
       STREAM_ID, CAST(sum(err) AS BIGINT) AS ERROR_COUNT, CAST(sum(succ) AS BIGINT) AS SUCCESS_COUNT,
       sum(rate) * 100 AS SUCCESS_RATE
FROM rio_samples
GROUP BY source_file, component, DATE_KEY, HOUR_KEY, MINUTE_KEY, cRegion, host, STREAM_ID
HAVING DATE_KEY IS NOT NULL AND STREAM_ID IS NOT NULL AND sum(err) IS NOT NULL
   AND sum(succ) IS NOT NULL AND sum(rate) IS NOT NULL
"""

ARCHIVE_RETENTION_SQL = """
SELECT path FROM archive_files
WHERE starts_with(path, '/linear/archive/') AND NOT contains(substr(path, 17), '/')
  AND contains(regexp_extract(path, '[^/]*$'), '2026_03_17_')
"""

EPOCH_TIME_KEYS_SQL = """
SELECT path, modified_ms,
       strftime(make_timestamp(modified_ms * 1000), '%Y-%m-%d') AS date_text,
       CAST(strftime(make_timestamp(modified_ms * 1000), '%Y%m%d') AS INTEGER) AS DATE_KEY,
       CAST(hour(make_timestamp(modified_ms * 1000)) AS INTEGER) AS HOUR_KEY,
       CAST(minute(make_timestamp(modified_ms * 1000)) - minute(make_timestamp(modified_ms * 1000)) % 15
            AS INTEGER) AS MINUTE_KEY
FROM archive_files
"""

RAW_PARTITION_RETENTION_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _LINEAR_RAW_CTE)}
SELECT component, DATE_KEY, count(*) AS records FROM linear_raw
WHERE reject_reason IS NULL AND DATE_KEY = 20260317 GROUP BY ALL
"""


def _day_filter_sql(day: str) -> str:
    return f"""
SELECT * FROM linear_export
WHERE regexp_full_match(sample_time, '{UTC_RE}')
  AND CAST(try_cast(substr(sample_time, 1, 10) || ' ' || substr(sample_time, 12, 8) AS TIMESTAMP)
           AS DATE) = DATE '{day}'
"""


TODAY_FILTER_SQL = _day_filter_sql("2026-03-20")
YESTERDAY_FILTER_SQL = _day_filter_sql("2026-03-19")

RIO_OUTAGE_RUNS_SQL = f"""
{_with(RIO_SAMPLES_SQL, _VALID_RIO_CTE)},
b AS (
  SELECT component, STREAM_ID,
         CAST(local_ts AS DATE) + to_hours(HOUR_KEY) + to_minutes(MINUTE_KEY) AS bucket,
         CAST(sum(err) AS BIGINT) AS e, CAST(sum(err + succ) AS BIGINT) AS t
  FROM vrio GROUP BY ALL
),
bad AS (
  SELECT *, CAST(epoch(bucket) / 900 AS BIGINT)
            - row_number() OVER (PARTITION BY component, STREAM_ID ORDER BY bucket) AS grp
  FROM b WHERE t > 0 AND (t - e) / t * 100 < 95.0
)
SELECT component, STREAM_ID, min(bucket) AS run_start, max(bucket) + INTERVAL 15 MINUTE AS run_end,
       count(*) AS buckets, CAST(sum(e) AS BIGINT) AS ERROR_COUNT, CAST(sum(t) AS BIGINT) AS TOTAL_COUNT
FROM bad GROUP BY component, STREAM_ID, grp
"""

COMPONENT_HOURLY_AVAILABILITY_SQL = _valid_linear_agg(
    "component, DATE_KEY, HOUR_KEY", "count(DISTINCT STREAM_ID) AS streams, "
)

def _linear_rollup_sql(component: str) -> str:
    return f"""
{_with(LINEAR_GROUPS_SQL)}
SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, title AS STREAM_NAME, STREAM_ID,
       facility AS FACILITY, region AS REGION, host AS HOST, VERSION, ERROR_COUNT, TOTAL_COUNT,
       input_rows, reject_reason
FROM linear_groups WHERE component = '{component}'
"""


LINEAR_ROLLUP_SQL = _linear_rollup_sql("edgecache")
PILLAR_ROLLUP_SQL = _linear_rollup_sql("pillar")

RIO_ROLLUP_SQL = f"""
{_with(RIO_GROUPS_SQL)}
SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, REGION, HOST, STREAM_ID, ERROR_COUNT,
       SUCCESS_COUNT, SUCCESS_RATE, input_rows, reject_reason
FROM rio_groups WHERE component = 'recorder'
"""

RIO_SENTINEL_FACTS_SQL = f"""
{_with(RIO_GROUPS_SQL)}
SELECT
  CASE WHEN reject_reason IS NULL THEN DATE_KEY ELSE 0 END AS DATE_KEY,
  CASE WHEN reject_reason IS NULL THEN HOUR_KEY ELSE 0 END AS HOUR_KEY,
  CASE WHEN reject_reason IS NULL THEN MINUTE_KEY ELSE 0 END AS MINUTE_KEY,
  CASE WHEN reject_reason IS NULL THEN REGION ELSE '' END AS REGION,
  CASE WHEN reject_reason IS NULL THEN HOST ELSE '' END AS HOST,
  CASE WHEN reject_reason IS NULL THEN STREAM_ID ELSE 0 END AS STREAM_ID,
  CASE WHEN reject_reason IS NULL THEN ERROR_COUNT ELSE 0 END AS ERROR_COUNT,
  CASE WHEN reject_reason IS NULL THEN SUCCESS_COUNT ELSE 0 END AS SUCCESS_COUNT,
  CASE WHEN reject_reason IS NULL THEN SUCCESS_RATE ELSE 0.0 END AS SUCCESS_RATE
FROM rio_groups WHERE component = 'recorder'
"""

UTC_TIME_KEYS_SQL = f"""
{_with(LINEAR_SAMPLES_SQL)}
SELECT source_file, component, sample_time, title, sid AS STREAM_ID, DATE_KEY, HOUR_KEY, MINUTE_KEY
FROM linear_samples
"""

RIO_LOCAL_TIME_KEYS_SQL = f"""
{_with(RIO_SAMPLES_SQL)}
SELECT source_file, component, _time, DATE_KEY, HOUR_KEY, MINUTE_KEY, cRegion, host, STREAM_ID,
       err AS ErrorCount, succ AS SuccessCount, rate AS SuccessRate
FROM rio_samples
"""

RIO_SQL_VIEW_SQL = f"""
{_with(RIO_SAMPLES_SQL)}
SELECT component, DATE_KEY, HOUR_KEY, MINUTE_KEY, cRegion, host, STREAM_ID AS streamID,
       err AS ErrorCount, succ AS SuccessCount, rate AS SuccessRate, _time AS timestamp
FROM rio_samples
"""

COMPONENT_ROUTING_SQL = """
SELECT DISTINCT 'linear' AS family, component,
       'w_' || lower(component) || '_raw_streams_15m_a' AS fact_table,
       CASE WHEN lower(component) = 'pillar' THEN 'ERROR_FREE' ELSE 'AVAILABILITY' END
         AS metric_column
FROM linear_export
UNION ALL
SELECT DISTINCT 'rio', component, 'rio_' || lower(component) || '_availability_15m_a',
       'SUCCESS_RATE'
FROM rio_export
"""

_BAD_CTE = """
bad AS (SELECT * FROM b WHERE t > 0 AND (t - e) / t * 100 < 95.0)"""

STREAM_INCIDENTS_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE, _BUCKETS_CTE, _BAD_CTE)},
starts AS (
  SELECT DISTINCT STREAM_ID, bucket AS incident_start FROM bad x
  WHERE NOT EXISTS (SELECT 1 FROM bad y WHERE y.STREAM_ID = x.STREAM_ID AND y.bucket = x.bucket - INTERVAL 15 MINUTE)
),
placed AS (
  SELECT bad.*, (SELECT max(incident_start) FROM starts s
                 WHERE s.STREAM_ID = bad.STREAM_ID AND s.incident_start <= bad.bucket) AS incident_start
  FROM bad
)
SELECT STREAM_ID, incident_start, max(bucket) + INTERVAL 15 MINUTE AS incident_end,
       count(DISTINCT bucket) AS buckets, count(DISTINCT component) AS components,
       first(component ORDER BY bucket, e DESC, component) AS origin,
       CAST(sum(e) AS BIGINT) AS ERROR_COUNT, CAST(sum(t) AS BIGINT) AS TOTAL_COUNT
FROM placed GROUP BY STREAM_ID, incident_start
"""

OUTAGE_HOST_CAUSE_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE, _BUCKETS_CTE, _BAD_CTE)},
runs AS (
  SELECT component, STREAM_ID, min(bucket) AS run_start, max(bucket) AS last_bucket FROM (
    SELECT *, CAST(epoch(bucket) / 900 AS BIGINT)
              - row_number() OVER (PARTITION BY component, STREAM_ID ORDER BY bucket) AS grp FROM bad)
  GROUP BY component, STREAM_ID, grp
),
hosts AS (
  SELECT r.component, r.STREAM_ID, r.run_start, v.host, sum(v.err) AS e, sum(v.tot) AS t
  FROM runs r JOIN valid v ON v.component = r.component AND v.STREAM_ID = r.STREAM_ID
    AND v.ts >= r.run_start AND v.ts < r.last_bucket + INTERVAL 15 MINUTE
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (w ORDER BY e DESC, host NULLS LAST) AS rn, count(*) OVER w AS hosts,
         sum(e) OVER w - e AS re, sum(t) OVER w - t AS rt
  FROM hosts WINDOW w AS (PARTITION BY component, STREAM_ID, run_start)
)
SELECT component, STREAM_ID, run_start, hosts, host, CAST(e AS BIGINT) AS host_error_count,
       CAST(t AS BIGINT) AS host_total_count, {_ratio('rt', 're')} AS rest_availability,
       {_ratio('rt', 're')} >= 95.0 AS healthy_without_host
FROM ranked WHERE rn = 1
"""

STREAM_SILENCES_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE, _BUCKETS_CTE)},
live AS (SELECT DISTINCT component, bucket FROM b),
gaps AS (
  SELECT component, STREAM_ID, bucket, lead(bucket) OVER (PARTITION BY component, STREAM_ID ORDER BY bucket) AS resumed_at
  FROM b
)
SELECT g.component, g.STREAM_ID, min(l.bucket) AS silence_start, g.resumed_at, count(*) AS missed_buckets
FROM gaps g JOIN live l ON l.component = g.component AND l.bucket > g.bucket
  AND (g.resumed_at IS NULL OR l.bucket < g.resumed_at)
GROUP BY g.component, g.STREAM_ID, g.bucket, g.resumed_at HAVING count(*) >= 4
"""

LINEAR_RIO_HEALTH_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE, RIO_SAMPLES_SQL)},
l AS (
  SELECT STREAM_ID, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start, sum(err) AS e, sum(tot) AS t FROM valid GROUP BY ALL
),
r AS (
  SELECT STREAM_ID, time_bucket(INTERVAL 15 MINUTE, clock_utc) AS bucket_start, sum(err) AS e, sum(succ) AS s
  FROM rio_samples
  WHERE clock_utc IS NOT NULL AND STREAM_ID IS NOT NULL AND err IS NOT NULL AND succ IS NOT NULL GROUP BY ALL
)
SELECT STREAM_ID, bucket_start, CAST(l.e AS BIGINT) AS linear_error_count, CAST(l.t AS BIGINT) AS linear_total_count,
       {_ratio('l.t', 'l.e')} AS linear_availability, CAST(r.e AS BIGINT) AS rio_error_count,
       CAST(r.s AS BIGINT) AS rio_success_count,
       CASE WHEN r.e + r.s <> 0 THEN r.s / (r.e + r.s) * 100 END AS rio_success_rate
FROM l FULL JOIN r USING (STREAM_ID, bucket_start)
"""

WEEKLY_AVAILABILITY_TREND_SQL = f"""
WITH {LINEAR_GROUPS_SQL.strip()},
facts AS (
  SELECT component, STREAM_ID, DATE_KEY, ERROR_COUNT, TOTAL_COUNT FROM (SELECT DISTINCT * FROM fact_history)
  UNION ALL
  SELECT component, STREAM_ID, DATE_KEY, ERROR_COUNT, TOTAL_COUNT FROM linear_groups WHERE reject_reason IS NULL
),
daily AS (
  SELECT component, STREAM_ID, DATE_KEY, CAST(try_strptime(CAST(DATE_KEY AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         sum(ERROR_COUNT) AS e, sum(TOTAL_COUNT) AS t
  FROM facts WHERE DATE_KEY > 9999999 GROUP BY ALL
),
weeks AS (
  SELECT d.component, d.STREAM_ID, d.DATE_KEY, d.e, d.t, sum(w.e) AS we, sum(w.t) AS wt
  FROM daily d LEFT JOIN daily w ON w.component = d.component AND w.STREAM_ID = d.STREAM_ID
    AND w.day BETWEEN d.day - 7 AND d.day - 1
  WHERE d.day IS NOT NULL GROUP BY ALL
)
SELECT component, STREAM_ID, DATE_KEY, CAST(e AS BIGINT) AS ERROR_COUNT, CAST(t AS BIGINT) AS TOTAL_COUNT,
       {_ratio('t', 'e')} AS availability, CAST(we AS BIGINT) AS week_error_count,
       CAST(wt AS BIGINT) AS week_total_count, {_ratio('wt', 'we')} AS week_availability
FROM weeks
"""

COUNTER_MEANING_CHECK_SQL = f"""
{_with(LINEAR_SAMPLES_SQL, _VALID_LINEAR_CTE)}
SELECT component, DATE_KEY, count(*) AS compared_rows,
       count(*) FILTER (abs((tot - err) / tot * 100 - pct) < 0.01) AS error_matches,
       count(*) FILTER (abs(err / tot * 100 - pct) < 0.01) AS success_matches
FROM valid WHERE tot <> 0 AND pct IS NOT NULL GROUP BY component, DATE_KEY
"""

RAW_PARTITION_DROP_SQL = f"""
WITH kept AS ({LINEAR_RAW_SINK_SQL})
SELECT component, DATE_KEY, count(*) AS records FROM kept WHERE DATE_KEY <> 20260317 GROUP BY component, DATE_KEY
"""

FACT_HISTORY_REPAIR_SQL = f"""
WITH merged AS ({FACT_BUCKET_MERGE_SQL}),
a AS (SELECT component, DATE_KEY, count(*) AS n, sum(ERROR_COUNT) AS e, sum(TOTAL_COUNT) AS t FROM merged GROUP BY ALL),
b AS (SELECT component, DATE_KEY, count(*) AS n, sum(ERROR_COUNT) AS e, sum(TOTAL_COUNT) AS t FROM fact_history GROUP BY ALL)
SELECT component, DATE_KEY, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       CAST(coalesce(b.e, 0) AS BIGINT) AS error_count_before, CAST(coalesce(a.e, 0) AS BIGINT) AS error_count_after,
       CAST(coalesce(b.t, 0) AS BIGINT) AS total_count_before, CAST(coalesce(a.t, 0) AS BIGINT) AS total_count_after
FROM b FULL JOIN a USING (component, DATE_KEY)
"""

_NEW = "source_file NOT IN (SELECT source_file FROM loaded_files WHERE status = 'done')"


def _accounted(family: str, rows: str, skipped: str, keys: str, reason: str) -> str:
    """Input rows of each new file, next to the groups of its rows."""
    return f"""
SELECT '{family}' AS family, source_file, component, n AS input_rows, skipped AS skipped_rows,
       count(k) FILTER (bad IS NULL) AS facts, CAST(coalesce(sum(k) FILTER (bad IS NULL), 0) AS BIGINT) AS fact_rows,
       count(k) FILTER (bad IS NOT NULL) AS rejected_groups,
       CAST(coalesce(sum(k) FILTER (bad IS NOT NULL), 0) AS BIGINT) AS rejected_rows
FROM (SELECT source_file, component, count(*) AS n, {skipped} AS skipped FROM {family}_export WHERE {_NEW} GROUP BY ALL)
LEFT JOIN (
  SELECT source_file, component, count(*) AS k, {reason} AS bad FROM {rows} WHERE {_NEW} GROUP BY source_file, component, {keys}
) USING (source_file, component) GROUP BY ALL
"""


_LINEAR_ACCOUNTS = _accounted(
    "linear",
    "linear_samples",
    "count(*) FILTER (title IS NULL OR length(title) < 20)",
    "DATE_KEY, HOUR_KEY, MINUTE_KEY, title, facility, region, host, ver",
    "CASE WHEN DATE_KEY IS NULL OR any_value(sid) IS NULL OR sum(err) IS NULL OR sum(tot) IS NULL OR sum(tot) = 0 THEN 1 END",
)
_RIO_ACCOUNTS = _accounted(
    "rio",
    "rio_samples",
    "0",
    "DATE_KEY, HOUR_KEY, MINUTE_KEY, cRegion, host, STREAM_ID",
    "CASE WHEN DATE_KEY IS NULL OR STREAM_ID IS NULL OR sum(err) IS NULL OR sum(succ) IS NULL OR sum(rate) IS NULL THEN 1 END",
)
LOAD_ACCOUNTING_SQL = f"{_with(LINEAR_SAMPLES_SQL, RIO_SAMPLES_SQL)} {_LINEAR_ACCOUNTS} UNION ALL {_RIO_ACCOUNTS}"

# Every statement above, keyed by the job it restates.
BY_QUERY = {
    "load_accounting": LOAD_ACCOUNTING_SQL,
    "fact_history_repair": FACT_HISTORY_REPAIR_SQL,
    "stream_incidents": STREAM_INCIDENTS_SQL,
    "outage_host_cause": OUTAGE_HOST_CAUSE_SQL,
    "stream_silences": STREAM_SILENCES_SQL,
    "linear_rio_health": LINEAR_RIO_HEALTH_SQL,
    "weekly_availability_trend": WEEKLY_AVAILABILITY_TREND_SQL,
    "counter_meaning_check": COUNTER_MEANING_CHECK_SQL,
    "raw_partition_drop": RAW_PARTITION_DROP_SQL,
    "linear_job": LINEAR_JOB_SQL,
    "pillar_job": PILLAR_JOB_SQL,
    "rio_job": RIO_JOB_SQL,
    "linear_rejects": LINEAR_REJECTS_SQL,
    "rio_rejects": RIO_REJECTS_SQL,
    "linear_sentinel_facts": LINEAR_SENTINEL_FACTS_SQL,
    "linear_raw": LINEAR_RAW_SQL,
    "rio_raw": RIO_RAW_SQL,
    "linear_raw_sink": LINEAR_RAW_SINK_SQL,
    "rio_raw_sink": RIO_RAW_SINK_SQL,
    "linear_csv_scan": LINEAR_CSV_SCAN_SQL,
    "rio_csv_scan": RIO_CSV_SCAN_SQL,
    "fact_history_dedup": FACT_HISTORY_DEDUP_SQL,
    "fact_bucket_merge": FACT_BUCKET_MERGE_SQL,
    "history_stream_daily": HISTORY_STREAM_DAILY_SQL,
    "history_component_daily": HISTORY_COMPONENT_DAILY_SQL,
    "fact_upsert": FACT_UPSERT_SQL,
    "export_dedup": EXPORT_DEDUP_SQL,
    "restated_buckets": RESTATED_BUCKETS_SQL,
    "late_rows": LATE_ROWS_SQL,
    "export_file_audit": EXPORT_FILE_AUDIT_SQL,
    "reject_reason_summary": REJECT_REASON_SUMMARY_SQL,
    "daily_component_summary": DAILY_COMPONENT_SUMMARY_SQL,
    "fact_reconcile": FACT_RECONCILE_SQL,
    "stream_daily_availability": STREAM_DAILY_AVAILABILITY_SQL,
    "stream_hourly_availability": STREAM_HOURLY_AVAILABILITY_SQL,
    "facility_region_availability": FACILITY_REGION_AVAILABILITY_SQL,
    "host_daily_errors": HOST_DAILY_ERRORS_SQL,
    "pillar_version_availability": PILLAR_VERSION_AVAILABILITY_SQL,
    "worst_streams_daily": WORST_STREAMS_DAILY_SQL,
    "low_availability_buckets": LOW_AVAILABILITY_BUCKETS_SQL,
    "outage_runs": OUTAGE_RUNS_SQL,
    "rolling_hour_availability": ROLLING_HOUR_AVAILABILITY_SQL,
    "bucket_coverage": BUCKET_COVERAGE_SQL,
    "stream_directory": STREAM_DIRECTORY_SQL,
    "rio_true_success_rate": RIO_TRUE_SUCCESS_RATE_SQL,
    "rio_host_daily": RIO_HOST_DAILY_SQL,
    "interrupted_loads": INTERRUPTED_LOADS_SQL,
    "load_latency": LOAD_LATENCY_SQL,
    "export_arrival_delay": EXPORT_ARRIVAL_DELAY_SQL,
    "missing_export_hours": MISSING_EXPORT_HOURS_SQL,
    "linear_incremental_load": LINEAR_INCREMENTAL_LOAD_SQL,
    "rio_incremental_load": RIO_INCREMENTAL_LOAD_SQL,
    "archive_retention": ARCHIVE_RETENTION_SQL,
    "epoch_time_keys": EPOCH_TIME_KEYS_SQL,
    "raw_partition_retention": RAW_PARTITION_RETENTION_SQL,
    "today_filter": TODAY_FILTER_SQL,
    "yesterday_filter": YESTERDAY_FILTER_SQL,
    "rio_outage_runs": RIO_OUTAGE_RUNS_SQL,
    "linear_rollup": LINEAR_ROLLUP_SQL,
    "pillar_rollup": PILLAR_ROLLUP_SQL,
    "rio_rollup": RIO_ROLLUP_SQL,
    "rio_sentinel_facts": RIO_SENTINEL_FACTS_SQL,
    "utc_time_keys": UTC_TIME_KEYS_SQL,
    "rio_local_time_keys": RIO_LOCAL_TIME_KEYS_SQL,
    "rio_sql_view": RIO_SQL_VIEW_SQL,
    "component_routing": COMPONENT_ROUTING_SQL,
    "component_hourly_availability": COMPONENT_HOURLY_AVAILABILITY_SQL,
}
