"""Where data comes from: stored tables and raw CSV exports."""

from streamhealth.sources.tables import (
    LINEAR_EXPORT_COLUMNS,
    RIO_EXPORT_COLUMNS,
    read_table,
    require_columns,
)

__all__ = [
    "LINEAR_EXPORT_COLUMNS",
    "RIO_EXPORT_COLUMNS",
    "read_table",
    "require_columns",
]
