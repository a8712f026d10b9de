import gzip
import json
from pathlib import Path

import pytest
from pyspark import TaskContext

from rollbook.llm import warc
from rollbook.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tests.llm.support import create_df, generate_text
from tests.support import assert_matches_sql, to_multiset, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_third_party_record(record_id, body):
    """Build a synthetic third-party WARC record with folded and lowercase header fields."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  urn:example:{record_id}\r\n"
    return f"{header}content-length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def round_trip(spark, pages_df, output_dir):
    warc.normalise_archives(
        warc.write_archives(pages_df, f"{output_dir}/whole"), f"{output_dir}/by record"
    )
    return warc.read_records(warc.read_index(spark, f"{output_dir}/by record"))


def test_query_matches_sql(spark, medium_dir, tmp_path):
    pages_df = spark.read.parquet(f"{medium_dir}/pages.parquet")
    copies_df = pages_df.selectExpr(
        "page_id * -1 - 1", "url", "left(html, page_id % 3 * 99999 + 99)"
    )
    pages_df.union(copies_df).toPandas().to_parquet(tmp_path / "pages.parquet")
    sql = f"WITH pages AS (FROM '{tmp_path}/pages.parquet') FROM ({ARCHIVED_PAGES_SQL})"
    assert_matches_sql(archived_pages(spark, str(tmp_path)), medium_dir, sql)


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    # Synthetic injection cases: a payload that looks like a record and a URL containing a header.
    record_like_payload = make_third_party_record(0, b"x" * 100).decode()
    rows = [
        *[(1, "http://a.example/ é\r\nWARC-Type: revisit", record_like_payload)] * 2,
        *((None, None, record_like_payload), (2, "", record_like_payload)),
        *((3, "u", None), (4, "u", ""), (5, "u", "é" * 50), (6, "u", "é" * 50)),
        *((7, "u", "x" * 99), (8, "u", "x" * 99), (9, "u", generate_text(500_000, 1))),
    ]
    pages_df = create_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "1 AS text"
    )
    records_df = warc.resolve_revisits(
        round_trip(spark, pages_df, tmp_path), "page_id", "payload"
    )
    original_ids = {None: 1, 2: 1, 6: 5}
    assert to_multiset(
        collect_tuples(records_df, "page_id", "record_type", "original.*")
    ) == to_multiset(
        (
            n,
            "revisit" if n in original_ids else "response",
            original_ids.get(n, n),
            (html or "").encode(),
        )
        for n, _, html in rows
    )


def test_normalise_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    records = [
        make_third_party_record(n, generate_text(n * 50, n).encode()) for n in range(30)
    ]
    stream = b"".join(records)
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(stream[:999]) + gzip.compress(stream[999:])
    )
    report_df = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path)), f"{tmp_path}/out"
    )
    assert collect_tuples(report_df, "records", "problem") == [(30, None)]

    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")
    compressed = archive_path.read_bytes()
    index = map(
        json.loads, Path(f"{archive_path}.index.jsonl").read_text().splitlines()
    )
    assert [
        gzip.decompress(compressed[e["offset"] :][: e["length"]]) for e in index
    ] == records
    assert gzip.decompress(compressed) == stream

    index_entry_df = warc.read_index(spark, f"{tmp_path}/out").where(
        "target_uri = 'urn:example:7'"
    )
    assert collect_tuples(warc.read_records(index_entry_df), "payload") == [
        (generate_text(350, 7).encode(),)
    ]
    with pytest.raises(FileExistsError):
        warc.normalise_archives(report_df, f"{tmp_path}/out")


def test_normalise_recovers_complete_records_from_corrupt_archives(spark, tmp_path):
    # These archives are deliberately corrupted.
    valid = make_third_party_record(1, b"body")
    large = make_third_party_record(2, generate_text(50_000, 2).encode())
    contents = {
        "cut-stream": gzip.compress(valid + large)[:-5000],
        "cut-record": gzip.compress(valid + large[:-100]),
        "stray-text": gzip.compress(valid + b"not a record\r\n"),
        "no-length": gzip.compress(valid + b"WARC/1.1\r\n\r\n"),
        "not-gzip": valid,
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    report = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path)), f"{tmp_path}/out"
    ).collect()
    assert sorted(row.records for row in report) == [0, 1, 1, 1, 1]
    assert all(row.problem for row in report)
    recovered_df = warc.read_records(warc.read_index(spark, f"{tmp_path}/out"))
    assert collect_tuples(recovered_df, "payload") == [(b"body",)] * 4


def test_query_raises_on_truncated_archive(spark, small_dir, tmp_path, monkeypatch):
    # Deliberately truncated: the query must fail rather than silently drop pages.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_third_party_record(1, b"body" * 9)[:-20])
    )
    monkeypatch.setattr(
        warc, "write_archives", lambda *_: warc.list_archives(spark, str(tmp_path))
    )
    with pytest.raises(OSError, match="cut off"):
        archived_pages(spark, small_dir)


def test_write_archives_is_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    original_page_record = warc.page_record

    def fail_on_first_attempt(page, *args):
        if page.page_id == 5 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return original_page_record(page, *args)

    monkeypatch.setattr(warc, "page_record", fail_on_first_attempt)
    warc.write_archives(
        create_df(spark, [(n, "u", "x") for n in range(9)], PAGES_SCHEMA, 1),
        str(tmp_path),
    )
    streams = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert b"".join(streams).count(b"WARC/1.1") == 9


def test_round_trip_handles_empty_table(spark, tmp_path):
    assert (
        round_trip(spark, create_df(spark, [], PAGES_SCHEMA), tmp_path).collect() == []
    )
