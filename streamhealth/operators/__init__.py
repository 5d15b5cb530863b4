"""DataFrame-to-DataFrame operators: rollups, validation, quality and reports."""
