"""The hourly load jobs: export in, 15-minute facts and quarantine out.

Each job reads one component's export by column name, rolls it up, splits
valid facts from rejected groups and appends both to their tables. Functions
named after a job return the facts as a DataFrame (nothing is written); the
``run_*`` functions do the whole job including the writes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.functions.parse import stream_id_from_title
from streamhealth.operators import linear as lin
from streamhealth.operators import rio
from streamhealth.plans.sql_views import rio_local_keys_sql
from streamhealth.sinks.writers import JdbcTarget, append_jdbc, append_partitioned, table_identifier
from streamhealth.sources.exports import typed_linear_export, typed_rio_export
from streamhealth.sources.tables import (
    LINEAR_EXPORT_COLUMNS,
    RIO_EXPORT_COLUMNS,
    read_table,
    require_columns,
    small_splits,
)


def normalise_component(component: str) -> str:
    """Lower-case a component once and check it can name a table."""
    return table_identifier(component).lower()


def linear_table_name(component: str) -> str:
    """The SQL table a linear component's facts are appended to."""
    return f"w_{normalise_component(component)}_raw_streams_15m_a"


def rio_table_name(component: str) -> str:
    """The SQL table a rio component's facts are appended to."""
    return f"rio_{normalise_component(component)}_availability_15m_a"


def read_linear_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored linear export, checked for its declared columns."""
    small_splits(spark)
    export = read_table(spark, data_dir, "linear_export")
    require_columns(export, LINEAR_EXPORT_COLUMNS, "linear export")
    if "error_count" in export.columns:
        raise ValueError("export has both success_count and error_count; which holds errors?")
    return export


def read_rio_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rio export, checked for its declared columns."""
    small_splits(spark)
    export = read_table(spark, data_dir, "rio_export")
    require_columns(export, RIO_EXPORT_COLUMNS, "rio export")
    return export


# ---------------------------------------------------------------- linear


def linear_component_groups(export: DataFrame, component: str) -> DataFrame:
    """Rollup groups of one linear component, before the validity check."""
    return lin.linear_groups(lin.linear_samples(export, normalise_component(component)))


def all_linear_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup groups of every linear component in one aggregation."""
    return lin.linear_groups(lin.linear_samples(read_linear_export(spark, data_dir)))


def all_linear_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid facts of every linear component, metric named ``ERROR_FREE``."""
    return lin.linear_facts(all_linear_groups(spark, data_dir), "ERROR_FREE", with_component=True)


def linear_job(spark: SparkSession, data_dir: str, component: str = "edgecache") -> DataFrame:
    """Facts one linear component's hourly job appends to its table."""
    comp = normalise_component(component)
    groups = linear_component_groups(read_linear_export(spark, data_dir), comp)
    return lin.linear_facts(groups, lin.metric_name(comp))


def pillar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the pillar job: keyed also by software version, metric ``ERROR_FREE``."""
    return linear_job(spark, data_dir, lin.VERSIONED_COMPONENT)


def linear_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined linear groups of every component, with their first reason."""
    return lin.linear_rejects(all_linear_groups(spark, data_dir))


def linear_sentinel_facts(
    spark: SparkSession, data_dir: str, component: str = "edgecache"
) -> DataFrame:
    """One component's facts with a placeholder row for each invalid group."""
    comp = normalise_component(component)
    groups = linear_component_groups(read_linear_export(spark, data_dir), comp)
    return lin.linear_sentinel_facts(groups, lin.metric_name(comp))


def linear_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every linear sample with a usable title as a detail record and its reject reason."""
    records = lin.linear_raw_records(lin.linear_samples(read_linear_export(spark, data_dir)))
    return records.select(
        "component",
        "DATE_KEY",
        "HOUR_KEY",
        "MINUTE_KEY",
        "STREAM_NAME",
        "STREAM_ID",
        "FACILITY",
        "REGION",
        "HOST",
        "ERROR_COUNT",
        "TOTAL_COUNT",
        "ERROR_FREE",
        "TIMESTAMP",
        "VERSION",
        "reject_reason",
    )


def linear_raw_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail records the raw sink keeps, every component."""
    records = lin.linear_raw_records(lin.linear_samples(read_linear_export(spark, data_dir)))
    return lin.linear_raw_kept(records)


def linear_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear export typed by column name."""
    return typed_linear_export(read_linear_export(spark, data_dir))


# ---------------------------------------------------------------- rio


def rio_component_groups(export: DataFrame, component: str) -> DataFrame:
    """Rollup groups of one rio component, before the validity check."""
    return rio.rio_groups(rio.rio_samples(export, normalise_component(component)))


def all_rio_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup groups of every rio component in one aggregation."""
    return rio.rio_groups(rio.rio_samples(read_rio_export(spark, data_dir)))


def rio_job(spark: SparkSession, data_dir: str, component: str = "recorder") -> DataFrame:
    """Facts one rio component's job appends to its table."""
    groups = rio_component_groups(read_rio_export(spark, data_dir), component)
    return rio.rio_facts(groups)


def rio_sentinel_facts(spark: SparkSession, data_dir: str, component: str = "recorder") -> DataFrame:
    """One rio component's facts with a placeholder row for each invalid group."""
    groups = rio_component_groups(read_rio_export(spark, data_dir), component)
    return rio.rio_sentinel_facts(groups)


def rio_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rio groups of every component, with their first reason."""
    return rio.rio_rejects(all_rio_groups(spark, data_dir))


def rio_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rio sample as a detail record with its reject reason."""
    records = rio.rio_raw_records(rio.rio_samples(read_rio_export(spark, data_dir)))
    return records.select(*rio.RAW_COLUMNS, "reject_reason")


def rio_raw_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rio detail records the raw sink keeps, every component."""
    return rio.rio_raw_kept(rio.rio_raw_records(rio.rio_samples(read_rio_export(spark, data_dir))))


def rio_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rio export typed by column name."""
    return typed_rio_export(read_rio_export(spark, data_dir))


# ---------------------------------------------------------------- whole jobs with writes


def _write_split(groups: DataFrame, facts: DataFrame, rejects: DataFrame, write_facts, write_rejects):
    """Write facts and rejects from one computation of the groups.

    The groups are much smaller than the input, so they are kept (spilling to
    disk if needed) while both outputs are written; a lost executor's blocks
    are recomputed from lineage.
    """
    groups.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_facts(facts)
        if write_rejects is not None:
            write_rejects(rejects)
    finally:
        groups.unpersist()


def run_linear_job(
    export: DataFrame,
    component: str,
    facts_target: JdbcTarget | str,
    rejects_path: str | None = None,
) -> str:
    """Whole hourly linear job: roll up, quarantine, append. Returns the fact table name.

    ``facts_target`` is a JDBC database, or a folder under which a Parquet table
    of the fact table's name is appended. Rejects go to a Parquet table
    partitioned by date next to it.
    """
    comp = normalise_component(component)
    table = linear_table_name(comp)
    groups = linear_component_groups(export, comp)
    facts = lin.linear_facts(groups, lin.metric_name(comp))
    rejects = lin.linear_rejects(groups)
    _write_split(
        groups,
        facts,
        rejects,
        lambda df: _append(df, facts_target, table),
        None if rejects_path is None else (lambda df: _append_rejects(df, rejects_path, table)),
    )
    return table


def run_rio_job(
    export: DataFrame,
    component: str,
    facts_target: JdbcTarget | str,
    rejects_path: str | None = None,
) -> str:
    """Whole rio job: roll up in local time, quarantine, append the nine columns."""
    comp = normalise_component(component)
    table = rio_table_name(comp)
    groups = rio_component_groups(export, comp)
    facts = rio.rio_facts(groups)
    rejects = rio.rio_rejects(groups)
    _write_split(
        groups,
        facts,
        rejects,
        lambda df: _append(df, facts_target, table),
        None if rejects_path is None else (lambda df: _append_rejects(df, rejects_path, table)),
    )
    return table


def _append(df: DataFrame, target: JdbcTarget | str, table: str) -> None:
    if isinstance(target, JdbcTarget):
        append_jdbc(df, target, table)
    else:
        append_partitioned(df, f"{target.rstrip('/')}/{table}", ("DATE_KEY",))


def _append_rejects(df: DataFrame, root: str, table: str) -> None:
    keyed = df.withColumn("DATE_KEY", F.coalesce(F.col("DATE_KEY"), F.lit(0)))
    append_partitioned(keyed, f"{root.rstrip('/')}/{table}_rejects", ("DATE_KEY",))


def run_raw_sink(records: DataFrame, root: str, family: str) -> dict[str, str]:
    """Append detail records in one pass: stored ones and rejected ones side by side.

    ``records`` carries a ``reject_reason`` (null for a storable record), as
    ``linear_raw_records`` / ``rio_raw_records`` make them. Rows are written
    under ``<root>/<family>_raw`` partitioned by outcome (``stored`` or
    ``rejected``), component and ``DATE_KEY``, so the input is read and parsed
    once for both. Each ``outcome=.../component=...`` folder is one
    component's table; a date filter prunes to its partitions. Returns the
    folders of the stored and the rejected records.
    """
    table_identifier(family)
    base = f"{root.rstrip('/')}/{family}_raw"
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("stored")).otherwise(F.lit("rejected"))
    append_partitioned(
        records.withColumn("outcome", outcome), base, ("outcome", "component", "DATE_KEY")
    )
    return {"stored": f"{base}/outcome=stored", "rejected": f"{base}/outcome=rejected"}


# ---------------------------------------------------------------- building blocks as jobs


def linear_rollup(spark: SparkSession, data_dir: str, component: str = "edgecache") -> DataFrame:
    """One linear component's rollup groups with sums, input size and reject reason."""
    groups = linear_component_groups(read_linear_export(spark, data_dir), component)
    return groups.select(
        "component",
        "DATE_KEY",
        "HOUR_KEY",
        "MINUTE_KEY",
        F.col("title").alias("STREAM_NAME"),
        "STREAM_ID",
        F.col("facility").alias("FACILITY"),
        F.col("region").alias("REGION"),
        F.col("host").alias("HOST"),
        F.col("group_version").alias("VERSION"),
        "ERROR_COUNT",
        "TOTAL_COUNT",
        "input_rows",
        "reject_reason",
    )


def pillar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pillar rollup groups, keyed also by software version."""
    return linear_rollup(spark, data_dir, lin.VERSIONED_COMPONENT)


def rio_rollup(spark: SparkSession, data_dir: str, component: str = "recorder") -> DataFrame:
    """One rio component's rollup groups with sums, input size and reject reason."""
    groups = rio_component_groups(read_rio_export(spark, data_dir), component)
    return groups.withColumnsRenamed({"cRegion": "REGION", "host": "HOST"}).select(
        "component", *rio.FACT_COLUMNS, "input_rows", "reject_reason"
    )


def utc_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear samples with a usable title and their UTC bucket keys and stream id."""
    samples = lin.linear_samples(read_linear_export(spark, data_dir))
    return samples.select(
        "source_file",
        "component",
        "sample_time",
        "title",
        stream_id_from_title("title").alias("STREAM_ID"),
        "DATE_KEY",
        "HOUR_KEY",
        "MINUTE_KEY",
    )


def rio_local_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rio samples with their fixed UTC-5 bucket keys and typed counters."""
    samples = rio.rio_samples(read_rio_export(spark, data_dir))
    return samples.select(
        "source_file",
        "component",
        "_time",
        "DATE_KEY",
        "HOUR_KEY",
        "MINUTE_KEY",
        "cRegion",
        "host",
        "STREAM_ID",
        F.col("err").alias("ErrorCount"),
        F.col("succ").alias("SuccessCount"),
        F.col("rate").alias("SuccessRate"),
    )


def rio_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rio local keys computed by SQL over a temporary view of the export."""
    return rio_local_keys_sql(spark, read_rio_export(spark, data_dir))


def component_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each component seen in the exports: its fact table and metric column."""
    linear = read_linear_export(spark, data_dir).select("component").distinct()
    rio_components = read_rio_export(spark, data_dir).select("component").distinct()
    comp = F.lower(F.col("component"))
    linear_routes = linear.select(
        F.lit("linear").alias("family"),
        "component",
        F.concat(F.lit("w_"), comp, F.lit("_raw_streams_15m_a")).alias("fact_table"),
        F.when(comp == F.lit(lin.VERSIONED_COMPONENT), F.lit("ERROR_FREE"))
        .otherwise(F.lit("AVAILABILITY"))
        .alias("metric_column"),
    )
    rio_routes = rio_components.select(
        F.lit("rio").alias("family"),
        "component",
        F.concat(F.lit("rio_"), comp, F.lit("_availability_15m_a")).alias("fact_table"),
        F.lit("SUCCESS_RATE").alias("metric_column"),
    )
    return linear_routes.unionByName(rio_routes)
