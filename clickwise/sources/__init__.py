"""Readers, ingest parsers and sinks."""

from clickwise.sources.access_log import malformed_access_lines, parse_access_log, tag_access_log
from clickwise.sources.csv_lines import (
    AD_CLICK_LAYOUT,
    BEHAVIOR_LAYOUT,
    LOGIN_LAYOUT,
    malformed_csv_lines,
    malformed_lines,
    parse_ad_click_lines,
    parse_behavior_lines,
    parse_lines,
    parse_login_lines,
)
from clickwise.sources.tables import SCHEMAS, read_table, read_table_stream, table_path

__all__ = [
    "AD_CLICK_LAYOUT",
    "BEHAVIOR_LAYOUT",
    "LOGIN_LAYOUT",
    "SCHEMAS",
    "malformed_access_lines",
    "malformed_csv_lines",
    "malformed_lines",
    "parse_access_log",
    "parse_ad_click_lines",
    "parse_behavior_lines",
    "parse_lines",
    "parse_login_lines",
    "read_table",
    "read_table_stream",
    "table_path",
    "tag_access_log",
]
