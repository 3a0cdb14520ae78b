"""Sources and sinks: raw tables, CSV files, header checks, workspaces and exports."""

from varzea.sources.headers import MissingHeadersError, header_report, require_headers
from varzea.sources.raw import RawInputs, read_raw_csv, read_raw_inputs, read_table

__all__ = [
    "MissingHeadersError",
    "RawInputs",
    "header_report",
    "read_raw_csv",
    "read_raw_inputs",
    "read_table",
    "require_headers",
]
