"""Schemas, readers and sinks."""

from moodlens.sources.readers import (
    load_table,
    scan_csv_dialect,
    scan_csv_header,
    scan_first_available,
    scan_parquet,
    scan_text_lines,
    table_path,
)
from moodlens.sources.sinks import (
    discard,
    materialize,
    materialize_only,
    release_work,
    save_model,
    shared_dir,
    stage_dir,
    write_and_reload,
    write_table,
    write_tables,
)

__all__ = [
    "discard",
    "load_table",
    "materialize",
    "materialize_only",
    "release_work",
    "save_model",
    "scan_csv_dialect",
    "scan_csv_header",
    "scan_first_available",
    "scan_parquet",
    "scan_text_lines",
    "shared_dir",
    "stage_dir",
    "table_path",
    "write_and_reload",
    "write_table",
    "write_tables",
]
