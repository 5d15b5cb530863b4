"""Continuously maintained rollups over export files arriving as a stream."""

from streamhealth.streaming.rollup import (
    csv_export_stream,
    start_rollup_from_stream,
    maintained_linear_facts,
    maintained_linear_rejects,
    maintained_rio_facts,
    maintained_rio_rejects,
    start_linear_rollup,
    start_rio_rollup,
    start_watermarked_linear_rollup,
)

__all__ = [
    "csv_export_stream",
    "start_rollup_from_stream",
    "maintained_linear_facts",
    "maintained_linear_rejects",
    "maintained_rio_facts",
    "maintained_rio_rejects",
    "start_linear_rollup",
    "start_rio_rollup",
    "start_watermarked_linear_rollup",
]
