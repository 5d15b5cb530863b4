"""Where results go: SQL tables over JDBC, and partitioned file tables."""

from streamhealth.sinks.writers import (
    JdbcTarget,
    append_jdbc,
    append_partitioned,
    overwrite_partitions,
    replace_table,
    table_identifier,
)

__all__ = [
    "JdbcTarget",
    "append_jdbc",
    "append_partitioned",
    "overwrite_partitions",
    "replace_table",
    "table_identifier",
]
