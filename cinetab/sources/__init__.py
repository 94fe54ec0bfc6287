"""Table and line sources: Parquet catalogue tables, dump lines, TSV text."""

from cinetab.sources.catalogue import (
    Catalogue,
    read_catalogue,
    read_table,
    read_table_in_file_order,
    table_path,
)
from cinetab.sources.dump import (
    FIRST_DROP,
    drop_literal,
    dump_stream_path,
    lines_of_drop,
    lines_of_file,
    read_dump_lines,
    read_dump_stream,
    read_tsv_lines,
)

__all__ = [
    "Catalogue",
    "FIRST_DROP",
    "drop_literal",
    "dump_stream_path",
    "lines_of_drop",
    "lines_of_file",
    "read_catalogue",
    "read_dump_lines",
    "read_dump_stream",
    "read_table",
    "read_table_in_file_order",
    "read_tsv_lines",
    "table_path",
]
