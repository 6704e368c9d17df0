"""Table schemas, readers and writers."""

from featureworks.sources.schemas import SCHEMAS, schema_of
from featureworks.sources.tables import (
    csv_scan,
    csv_sink_monthly,
    read_table,
    read_stream,
    write_table,
)

__all__ = ["SCHEMAS", "schema_of", "read_table", "read_stream", "write_table", "csv_scan", "csv_sink_monthly"]
