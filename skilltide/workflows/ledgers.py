"""Track the requests or feed pages a job has processed, indefinitely and in about one bit each.

Each ledger row is a bitmap of 64 consecutive ids on one day. Sequential ids produce dense bitmaps,
which compress very well. A duplicate has the same timestamp as its original, so however late it
arrives, a batch only needs to read the bitmaps for its own days and ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date
from skilltide.operators import access
from skilltide.operators.joins import distinct_rows, semi_join
from skilltide.sources.schemas import BIGINT, DATE, Table, columns
from skilltide.sources.store import Store, Update
from skilltide.workspace import materialize

_REQUIRED_COLUMNS = (
    "request_id",
    "ts",
    "key_hash",
    "endpoint",
    "method",
    "status_code",
    "elapsed_ms",
)
_BITMAP_KEY = ("day", "id_block")
_BLOCK_BITS = 6


def define_ledger(name: str) -> Table:
    """Return the table definition for a ledger. Each job has its own ledger."""
    return Table(name, columns(day=DATE, id_block=BIGINT, seen=BIGINT), dated_by="day")


def register_new_requests(
    store: Store, update: Update, ledger: Table, requests: DataFrame
) -> DataFrame:
    """Return the requests not yet in ``ledger``, deduplicated and with their API keys hashed.

    ``update`` records them in the ledger, including rejected requests. Its other results are
    therefore final: duplicates and replays are not re-evaluated, even if the keys have since changed.
    """
    deduplicated = distinct_rows(
        access.with_key_hash(requests).select(*_REQUIRED_COLUMNS), "request_id"
    )
    new_requests = materialize(_with_bitmap_columns(deduplicated, "request_id", "ts"))
    if store.partitions(ledger):
        new_requests = _filter_unprocessed(store, ledger, new_requests)
    _append_to_ledger(update, ledger, new_requests)
    return new_requests.select(*_REQUIRED_COLUMNS)


def register_new_pages(
    store: Store, update: Update, ledger: Table, pages: DataFrame
) -> DataFrame:
    """Return the feed pages not yet in ``ledger`` and record them as part of ``update``.

    The check uses only ids and timestamps, so pages from earlier batches are never parsed again.
    Duplicates within the batch are kept here and dropped downstream, once reduced to a few values.
    """
    new_page_ids = _with_bitmap_columns(
        pages.select("page_id", "fetched_at"), "page_id", "fetched_at"
    )
    if store.partitions(ledger):
        new_page_ids = _filter_unprocessed(
            store, ledger, materialize(new_page_ids.distinct())
        )
        pages = semi_join(pages, new_page_ids.select("page_id"))
    _append_to_ledger(update, ledger, new_page_ids)
    return pages


def _with_bitmap_columns(rows: DataFrame, id_col: str, timestamp_col: str) -> DataFrame:
    """Add each row's bitmap key (``day``, ``id_block``) and bit mask (``bit``)."""
    bit_offset = F.pmod(id_col, F.lit(1 << _BLOCK_BITS)).cast("int")
    bitmap_columns = {
        "day": utc_date(F.coalesce(timestamp_col, F.timestamp_seconds(F.lit(0)))),
        "id_block": F.shiftright(id_col, _BLOCK_BITS),
        "bit": F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset),
    }
    return rows.withColumns(bitmap_columns)


def _filter_unprocessed(store: Store, ledger: Table, batch: DataFrame) -> DataFrame:
    bitmaps = store.find(ledger, materialize(batch.select(*_BITMAP_KEY).distinct()))
    merged = materialize(
        bitmaps.groupBy(*_BITMAP_KEY).agg(F.bit_or("seen").alias("seen"))
    )
    is_new = F.zeroifnull("seen").bitwiseAND(F.col("bit")) == 0
    return materialize(batch.join(merged, list(_BITMAP_KEY), "left").filter(is_new))


def _append_to_ledger(update: Update, ledger: Table, batch: DataFrame) -> None:
    update.append(
        ledger, batch.groupBy(*_BITMAP_KEY).agg(F.bit_or("bit").alias("seen"))
    )
