"""Archives round-trip against digests computed directly; page contents are made up."""

import base64
import hashlib
import uuid

from tessera.llm import warc

SCHEMA = "page_id long, url string, html string, payload string"


def archive(spark, scratch_dir, rows, **options):
    path = f"{scratch_dir}/warc-{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), path, "page_id", "url", "html", **options)
    return sorted((tuple(r) for r in warc.read_archives(spark, path).collect()), key=str), path


def expected(rows, least=0):
    out = []
    for key, _, html, _ in rows:
        body = (html or "").encode()
        same = [k for k, _, h, _ in rows if (h or "").encode() == body and k is not None]
        newest = max(same, default=None)
        again = len(body) >= least and newest is not None and key != newest
        out.append((key, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                    "revisit" if again else "response", newest if again else None))
    return sorted(out, key=str)


def test_odd_pages_and_payloads_over_many_files(spark, scratch_dir):
    long = "é\r\n\r\nWARC/1.1\r\n" * 40
    rows = [(1, "http://a.example/x\r\ny", "same", "x"), (3, None, "same", None), (2, "u", "same", None),
            (4, "u", None, None), (5, "u", "", None), (6, "u", long, None), (7, "u", long + "x", None),
            (None, "u", "same", None), (None, "u", "alone", None), (9, "u", "twice", None), (9, "u", "twice", None)]
    got, _ = archive(spark, scratch_dir, rows, chunk_bytes=17, records_per_file=3)
    assert got == expected(rows)
    got, path = archive(spark, scratch_dir, rows, least_bytes=5)
    assert got == expected(rows, 5)
    kinds = [r.value for r in spark.read.text(path).collect() if r.value.startswith("WARC-Type")]
    assert len(kinds) == len(rows)


def test_no_pages(spark, scratch_dir):
    assert archive(spark, scratch_dir, [])[0] == []
