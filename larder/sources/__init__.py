"""Sources and sinks: landed tables, CSV/TSV landing, JSON and HTML extraction,
JDBC copies and table storage."""

from larder.sources.tables import Tables

__all__ = ["Tables"]
