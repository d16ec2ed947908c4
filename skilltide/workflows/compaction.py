"""Compact the small files created by frequent appends, which slow down subsequent scans."""

from collections.abc import Iterable

from skilltide.sources.schemas import STORED_TABLES, Table
from skilltide.sources.storage import fragmented_partitions
from skilltide.sources.store import Store

MIN_FILES = 8
SMALL_FILE_BYTES = 8 * 1024 * 1024


def compact(
    store: Store, tables: Iterable[Table] = STORED_TABLES, min_files: int = MIN_FILES
) -> None:
    """Rewrite partitions that have many small files, without changing their data."""
    with store.update() as update:
        for table in tables:
            if partitions := fragmented_partitions(
                store, table, min_files, SMALL_FILE_BYTES
            ):
                update.replace(
                    table, store.read(table, partitions), partitions, regroup=True
                )
