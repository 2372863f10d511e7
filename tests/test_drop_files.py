"""Reading a drop folder of real CSV files gives the same bronze rows as its lines.

The files below are made up for the test.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from brinelake.schemas import CSV_HEADER
from brinelake.sources.csv_drop import bronze_batch, bronze_from_fields, read_drop_files
from tests.helpers import as_multiset

FILES = {
    "day1/a.csv": [CSV_HEADER, "A1,2026-03-01 10:00:00,CLI-1,Desk, toys ,10.00,2,Web", ',2026-03-01,CLI-2,"Lamp, large",lights,abc,1,Shop', ""],
    "day2/b-resend.csv": [CSV_HEADER, "\tB1,2026-03-02T09:00:00,CLI-3,Chair,Seating\t,12.50,2.7, App "],
}


def test_files_and_lines_agree(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = []
    for name, lines in FILES.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        rows += [(name, dt.datetime(2026, 3, 3), i + 1, line) for i, line in enumerate(lines)]
    stamp = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    from_files = bronze_from_fields(read_drop_files(spark, folder), stamp)
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, line string")
    from_lines = bronze_batch(lines, stamp)
    assert from_files.schema == from_lines.schema
    assert dict(from_files.dtypes)["quantity"] == "double" and dict(from_files.dtypes)["price"] == "string"
    assert as_multiset(from_files.collect()) == as_multiset(from_lines.collect())
    names = {r.file_name for r in read_drop_files(spark, folder).select("file_name").collect()}
    assert names == set(FILES)
    assert read_drop_files(spark, folder).where(F.col("sale_id") == "\tB1").first().channel == " App "
