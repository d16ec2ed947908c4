"""Tests that WARC archives round-trip regardless of split size or records embedded in payloads."""

import gzip
import hashlib
import random

import pytest

from skilltide.llm import queries
from skilltide.llm.warc import (
    read_archives,
    get_read_task_count,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def resource(block: bytes, length: int | None = None) -> bytes:
    """Build a synthetic record mimicking a third-party writer; ``length`` overrides its Content-Length."""
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\ncontent-length: %d\r\n\r\n"
    return header % (len(block) if length is None else length) + block + b"\r\n\r\n"


@pytest.mark.parametrize(("compress", "split_bytes"), [(False, 2500), (True, 700)])
def test_edge_case_pages_and_embedded_records_round_trip_with_small_splits(
    spark, tmp_path, compress, split_bytes
):
    embedded_records = (resource(b"quoted") * 300).decode()
    large_html = "é" * 500
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.invalid/x y\r\nWARC-Type: revisit", embedded_records),
    ]
    rows += [(n, f"http://a.invalid/{n}", large_html) for n in (4, 5, 5, None)]
    rows += [(n, "http://a.invalid/", large_html[1:] + "e") for n in (6, 7)]
    rows += [(8, "http://a.invalid/" + "long" * 9000, "\r\n\r\n")]
    pages = with_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "payload", "digest", "refers_to"
    ).coalesce(2)
    output_dir = str(tmp_path / "a b")
    manifest = write_archives(pages, output_dir, compress=compress)
    assert sum(n for (n,) in collect_tuples(manifest, "n_records")) == len(rows)

    records = collect_dicts(read_archives(spark, output_dir, split_bytes))
    records.sort(key=lambda record: record["page_id"] or 9)
    rows.sort(key=lambda row: row[0] or 9)
    for record, (page_id, _, html) in zip(records, rows, strict=True):
        payload = (html or "").encode()
        is_revisit = page_id in (4, None)
        assert record["page_id"] == page_id
        assert record["record_type"] == ("revisit" if is_revisit else "response")
        assert record["payload"] == (None if is_revisit else payload)
        assert record["payload_bytes"] == len(payload)
        assert record["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert record["refers_to"] == (5 if is_revisit else None)
        assert record["refers_to_record"] == (
            records[4]["record_id"] if is_revisit else None
        )
    assert records[2]["url"] == "http://a.invalid/x%20y%0D%0AWARC-Type:%20revisit"


@pytest.mark.parametrize("split_bytes", [13, 10**6])
def test_ignores_embedded_record_ending_at_real_record_boundary(
    spark, tmp_path, split_bytes
):
    unterminated_record = resource(b"ends with its host")[:-4]
    blocks = [
        unterminated_record,
        resource(b"", length=70),
        b"WARC/1.1\r\n",
        resource(b"", length=10**9),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(resource, blocks)))
    records_df = read_archives(spark, str(tmp_path), split_bytes)
    records = collect_tuples(records_df, "offset", "record_type", "payload")
    assert [row[1:] for row in records] == [("resource", block) for block in blocks]


def test_nested_gzip_archive_is_read_as_payload(spark, tmp_path):
    inner = gzip.compress(resource(b"inner")) * 5
    (tmp_path / "outer.warc.gz").write_bytes(
        gzip.compress(resource(inner), compresslevel=0) * 2
    )
    assert collect_tuples(read_archives(spark, str(tmp_path), 100), "payload") == [
        (inner,),
        (inner,),
    ]


def test_reports_offsets_of_corrupt_records(spark, tmp_path):
    # These archives are corrupted on purpose.
    valid_record = resource(b"whole")
    (tmp_path / "cut.warc").write_bytes(valid_record + resource(b"cut off")[:-6])
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    (tmp_path / "empty.warc").touch()
    records = collect_tuples(
        read_archives(spark, str(tmp_path)), "record_type", "offset"
    )
    assert records == [("damaged", 0), ("damaged", len(valid_record)), ("resource", 0)]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
    assert resolve_revisits(read_archives(spark, str(tmp_path))).isEmpty()


def test_resolve_revisits_restores_payloads(spark, tmp_path):
    rows = [
        (None, "é" * 500),
        *((n, "é" * 500) for n in (1, 2, 2)),
        (3, "small"),
        (4, "small"),
    ]
    write_archives(
        table(spark, [(n, "", html) for n, html in rows], PAGE_SCHEMA), str(tmp_path)
    )
    records_df = with_conflicting_columns(
        read_archives(spark, str(tmp_path)), "record_id_key", "salt"
    )
    resolved_df = resolve_revisits(records_df)
    assert resolved_df.columns == records_df.columns
    assert collect_tuples(resolved_df, "page_id", "payload") == [
        (n, html.encode()) for n, html in rows
    ]
    unmatched_df = resolve_revisits(records_df.filter("record_type = 'revisit'"))
    assert collect_tuples(unmatched_df, "page_id", "payload") == [
        (None, None),
        (1, None),
    ]


def test_revisits_match_brute_force_deduplication(spark, tmp_path):
    rng = random.Random(0)
    bodies = [
        None,
        "",
        "é" * 499,
        "é" * 500,
        *("x" * size for size in (999, 1000, 1001)),
    ]
    bodies += [f"{'x' * 1500}{n}" for n in range(40)]
    page_ids = rng.sample(range(-500, 500), 300)
    rows = [(n, "", rng.choice(bodies) if n % 3 else "common " * 200) for n in page_ids]
    table(spark, rows, PAGE_SCHEMA).coalesce(2).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    payloads = {n: (html or "").encode() for n, _, html in rows}
    expected = []
    for page_id, payload in sorted(payloads.items()):
        latest_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        is_revisit = len(payload) >= 1000 and latest_id != page_id
        record = ("revisit", latest_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    assert collect_tuples(queries.warc_round_trip(spark, str(tmp_path))) == expected


def test_reads_multiple_splits_per_task(spark, tmp_path):
    blocks = [b"block %04d" % number for number in range(400)]
    for part in range(100):
        (tmp_path / f"{part}.warc").write_bytes(
            b"".join(map(resource, blocks[part::100]))
        )
    records_df = read_archives(spark, str(tmp_path), split_bytes=100)
    assert (
        sorted(bytes(payload) for (payload,) in collect_tuples(records_df, "payload"))
        == blocks
    )
    assert [get_read_task_count(splits, cores=8) for splits in (1, 300, 6_400_000)] == [
        1,
        32,
        100_000,
    ]
