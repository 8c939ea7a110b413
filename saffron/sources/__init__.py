"""Table schemas, readers and writers."""

from saffron.sources.tables import (
    ORDER_LINES_SCHEMA,
    REPORT_REQUESTS_SCHEMA,
    SENTIMENT_LEXICON_SCHEMA,
    export_csv,
    path_exists,
    read_lexicon,
    read_order_lines,
    read_report_requests,
    read_sales_csv,
    read_table,
    table_path,
    table_version,
    write_table,
)

__all__ = [
    "ORDER_LINES_SCHEMA",
    "REPORT_REQUESTS_SCHEMA",
    "SENTIMENT_LEXICON_SCHEMA",
    "export_csv",
    "path_exists",
    "read_lexicon",
    "read_order_lines",
    "read_report_requests",
    "read_sales_csv",
    "read_table",
    "table_path",
    "table_version",
    "write_table",
]
