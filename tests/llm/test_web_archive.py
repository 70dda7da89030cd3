"""Archives written and read back, on pages made up here."""

import base64
import glob
import gzip
import hashlib

import pytest

from basketflow.llm import web_archive as wa

SCHEMA = "page_id long, url string, html string, digest string, payload string, id string, original long"
QUOTE = "<pre>WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\nWARC-Type: warcinfo\r\n\r\n</pre>"
PAGES = [
    (1, "http://a.org/x?y=1", "<p>één 漢字 😀</p>"), (2, None, None), (3, "http://b.org/", ""), (4, "http://b.org/a b\r\nX-Evil: 1", "<p>één 漢字 😀</p>"),
    (5, "", QUOTE), (6, "not a url", "ends in blank lines\r\n\r\n\r\n\r\n"), (7, "http://b.org/", "\r\n\r\n"), (8, "http://b.org/", "x" * 3_000_000),
    (9, "http://b.org/", QUOTE + "\r\n\r\nWARC/"), (10, "http://b.org/", "\r\n"), (11, "http://b.org/", "WARC/"),
] + [(i, f"http://c.org/{i}", "same") for i in range(100, 400)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('archive')}/pages"
    wa.write_archive(spark.createDataFrame([(*p, "a", "b", "c", 0) for p in PAGES], SCHEMA).repartition(3), path)
    return path


def test_every_page_comes_back_as_one_capture(spark, archive):
    last = {}
    for i, _, html in PAGES:
        last[html or ""] = max(i, last.get(html or "", i))
    found = {int(r.record_id.split(":")[2]): r for r in wa.captures(spark, archive).collect()}
    assert len(found) == len(PAGES) == wa.captures(spark, archive).count()
    for i, url, html in PAGES:
        row, payload = found[i], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last[html or ""] == i:
            assert (row.type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.type, row.refers_to, row.payload) == ("revisit", f"urn:page:{last[html or '']}:response", None)
        assert row.request.record_id == f"urn:page:{i}:request" and row.request.headers.startswith("GET ")
        assert f"payload-length: {len(payload)}" in row.metadata.headers
        assert "\n" not in (row.target_uri or "")


def test_files_are_wellformed_archives(archive):
    """Walk each file by its declared lengths alone."""
    records = 0
    for file in glob.glob(f"{archive}/part-*.gz"):
        data, at = gzip.open(file).read(), 0
        while at < len(data):
            head = data[at:].partition(b"\r\n\r\n")[0]
            assert head.startswith(b"WARC/1.1\r\n")
            at += len(head) + 4 + int(head.lower().partition(b"\r\ncontent-length: ")[2].split(b"\r\n")[0])
            assert data[at : at + 4] == b"\r\n\r\n"
            at, records = at + 4, records + 1
    assert records == 3 * len(PAGES)


def test_foreign_archives_lack_companions(spark, tmp_path):
    """An older version, several gzip members, an information record, no metadata, and two requests."""
    def record(kind, name, extra, block):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{extra}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    http = "Content-Type: application/http; msgtype=response\r\n"
    parts = [
        record("warcinfo", "i", "", "software: made up"), record("request", "q2", "WARC-Concurrent-To: <r>\r\n", ""),
        record("response", "r", http, "HTTP/1.1 200 OK\r\n\r\nhello"), record("request", "q1", "WARC-Concurrent-To: <r>\r\n", ""),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (row,) = wa.captures(spark, str(tmp_path)).collect()
    assert (row.record_id, bytes(row.payload), row.request.record_id, row.metadata) == ("r", b"hello", "q1", None)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(parts[2][:-8]))
    with pytest.raises(Exception, match="ends inside a record"):
        wa.captures(spark, str(tmp_path)).collect()


def test_an_empty_table_has_no_captures(spark, tmp_path):
    wa.write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert wa.captures(spark, f"{tmp_path}/none").collect() == []
