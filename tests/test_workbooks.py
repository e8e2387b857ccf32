"""Workbook export and ingest round trips on frames built here."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from tessera.sources.workbooks import export_workbooks, read_workbooks
from tessera.sources.xlsx import read_workbook, write_workbook


def test_cell_codec_round_trip():
    rows = [["text", 1, 2.5, True, dt.datetime(2020, 1, 2, 3, 4, 5), dt.date(2021, 6, 7)],
            [" lead & <trail> ", None, float("nan"), False, None, None],
            ["ünïcode " + "x" * 5000, -7, 1e-12, None, None, None]]
    buf = io.BytesIO()
    assert write_workbook(buf, list("abcdef"), rows) == 3
    back = list(read_workbook(buf.getvalue()))
    assert back[0] == list("abcdef")
    assert back[1][:4] == ["text", 1, 2.5, True]
    assert back[1][4] == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert back[1][5] == dt.datetime(2021, 6, 7)
    assert back[2] == [" lead & <trail> ", None, None, False]
    assert back[3][0].startswith("ünïcode") and back[3][1] == -7


def test_sheets_beyond_the_size_of_a_plain_archive(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10_000)
    buf = io.BytesIO()
    assert write_workbook(buf, ["n"], ([i] for i in range(5000))) == 5000
    assert [r[0] for r in read_workbook(buf.getvalue())][1:] == list(range(5000))


def test_a_workbook_is_read_as_its_rows_are_asked_for():
    buf = io.BytesIO()
    write_workbook(buf, ["id", "text"], ([i, os.urandom(50).hex()] for i in range(20_000)))
    size, taken = buf.tell(), []

    class Watched(io.BytesIO):
        def read(self, n=-1):
            data = super().read(n)
            taken.append(len(data))
            return data

    rows = read_workbook(Watched(buf.getvalue()))
    assert next(rows) == ["id", "text"] and next(rows)[0] == 0
    assert sum(taken) < size / 4
    assert sum(1 for _ in rows) == 19_999


def test_small_batches_give_the_same_rows(spark, scratch_dir):
    df = spark.range(0, 90).select("id", (F.col("id") / 4).alias("x"), F.lit(None).cast("string").alias("s"))
    out = os.path.join(scratch_dir, "batches")
    export_workbooks(df, out, None, ["id"]).collect()
    whole, cut = read_workbooks(spark, out, df.schema), read_workbooks(spark, out, df.schema, batch_cells=20)
    assert cut.count() == 90 and cut.exceptAll(whole).count() == 0


def test_export_spills_full_sheets_and_reads_back(spark, scratch_dir):
    df = spark.range(0, 250).select(
        F.col("id"), (F.col("id") % 2).alias("g"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id").cast("string")).alias("s"),
        (F.col("id") / 4).alias("x"))
    out = os.path.join(scratch_dir, "spill")
    manifest = export_workbooks(df, out, F.col("g"), ["id"], sheet_rows=40).collect()
    per_group: dict[str, list[int]] = {}
    for r in manifest:
        per_group.setdefault(r.partition, []).append((r.workbook, r.rows))
    for books in per_group.values():
        books.sort()
        assert [w for w, _ in books] == list(range(1, len(books) + 1))
        assert all(n == 40 for _, n in books[:-1]) and sum(n for _, n in books) == 125
    back = read_workbooks(spark, out, df.schema)
    assert back.drop("source_file", "source_row").exceptAll(df).count() == 0
    assert back.count() == 250
    assert back.agg(F.min("source_row")).first()[0] == 2


def test_long_prices_workbook_round_trip(spark, scratch_dir):
    from tessera.plans.handoff import export_long_prices_workbook
    from tessera.plans.prices import prices_long
    from tessera.sources.tables import read_table

    from .conftest import folder
    long = prices_long(read_table(spark, folder("odd"), "median_sale_prices"))
    out = os.path.join(scratch_dir, "long_prices")
    manifest = export_long_prices_workbook(long, out).collect()
    assert sum(r.rows for r in manifest) == long.count()
    back = read_workbooks(spark, out, long.schema).drop("source_file", "source_row")
    assert back.exceptAll(long).count() == 0 and long.exceptAll(back).count() == 0


def test_price_workbooks_read_back_with_discovered_header(spark, scratch_dir):
    from tessera.plans.handoff import ingest_price_workbooks
    from tessera.sources.tables import read_table

    from .conftest import folder
    wide = read_table(spark, folder("odd"), "median_sale_prices")
    out = os.path.join(scratch_dir, "price_books")
    export_workbooks(wide, out, None, ["Region"], sheet_rows=40).collect()
    back = ingest_price_workbooks(spark, out)
    assert back.columns[:-2] == wide.columns
    values = back.drop("source_file", "source_row")
    assert values.exceptAll(wide).count() == 0 and wide.exceptAll(values).count() == 0
