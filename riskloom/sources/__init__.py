"""Readers and writers of the workload's tables."""

from riskloom.sources.tables import (
    read_csv_survey,
    read_table,
    spread,
    write_partitioned,
)

__all__ = ["read_csv_survey", "read_table", "spread", "write_partitioned"]
