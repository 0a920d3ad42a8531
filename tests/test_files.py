"""Landing-folder listing, ZIP expansion, archived CSV parsing and CSV round trips.

All files here are made up for the test: small ZIP archives of customer CSVs,
a truncated archive, a plain text file with a .zip name, hidden and staging
entries and an empty file.
"""

from __future__ import annotations

import io
import os
import random
import zipfile

import pytest
from cartlens.sources.csv_io import read_csv, write_csv

GOOD_CSV = 'id,name,created_at\n1,Ann,2021-02-03 04:05:06\n2,"Weiß, ""Björn""",2022-01-01 00:00:00\n' \
    'x7,Bad Id,2022-01-01 00:00:00\n4,Bad Time,2022-13-01 00:00:00\n5,  Blank Ends  ,2020-05-05 05:05:05\n'


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _landing(root) -> dict[str, bytes]:
    files = {
        "in/2021/a.zip": _zip({"customers_1.csv": GOOD_CSV.encode(), "notes/readme.txt": b"feed export"}),
        "in/2021/b.zip": _zip({"customers_2.csv": b"id,name,created_at\n"}),
        "in/2022/truncated.zip": _zip({"customers_3.csv": GOOD_CSV.encode()})[:40],
        "in/2022/plain.zip": b"id,name\n1,not a zip\n",
        "in/2022/empty.zip": b"",
        "in/.hidden/c.zip": _zip({"x.csv": b"id,name,created_at\n9,Hidden,2020-01-01 00:00:00\n"}),
        "in/__staging/d.zip": _zip({"x.csv": b"id,name,created_at\n9,Staged,2020-01-01 00:00:00\n"}),
        "in/2022/_temp.zip": _zip({"x.csv": b"id,name,created_at\n9,Temp,2020-01-01 00:00:00\n"}),
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return files


def test_csv_round_trip_keeps_null_empty_quotes_and_blanks(spark, tmp_path):
    # Made-up names covering commas, quotes, line breaks, blanks, Unicode, NULL and empty.
    rows = [(1, None, "a"), (2, "", "b"), (3, ' x, "y" ', "c"), (4, "multi\nline", "d"), (5, "Ünïcødé", None)]
    df = spark.createDataFrame(rows, "id long, name string, created_at string")
    path = str(tmp_path / "target_customer.csv")
    write_csv(df.repartition(2), path)
    write_csv(df.repartition(3), path)
    back = sorted(tuple(r) for r in read_csv(spark, path, "id long, name string, created_at string").collect())
    assert back == rows
