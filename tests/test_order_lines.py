"""Unquoted order lines on made-up files with headers, short lines and values that don't parse."""

import datetime as dt
import os
from decimal import Decimal

from starlens.sources.order_lines import ingest_unquoted_order_lines

START = "{},A-1,2025-01-02,2025-01-05,First,C-9,Ann Lee,Home,France,Lyon,Rhone,,East,P-1,Desk,Lamps,"


def test_fields_are_counted_from_both_ends(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "orders")
    os.makedirs(folder)
    lines = ["row_id,order_id,and so on", START.format(1) + 'Lamp, 3" wide, red,12.5,2,0.20,-1.2500', START.format(2) + ",12,2,0,", "",
             START.format(3) + "Lamp,12.5,2,0.20", START.format("x") + "Lamp,12.5,2,0.20,1", START.format(5) + "Lamp,12.5,two,0.20,1",
             START.format(6).replace("2025-01-05", "2025-02-30") + "Lamp,12.5,2,0.20,1"]
    for name in ("one.csv", "two.csv"):
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join(lines))
    accepted, rejected = os.path.join(scratch_dir, "accepted"), os.path.join(scratch_dir, "rejected")
    rows = ingest_unquoted_order_lines(spark, folder, accepted, rejected).orderBy("row_id").collect()
    assert [r.row_id for r in rows] == [1, 1, 2, 2]
    assert rows[0].product_name == 'Lamp, 3" wide, red' and rows[0].profit == Decimal("-1.2500") and rows[0].order_date == dt.date(2025, 1, 2)
    assert rows[2].product_name == "" and rows[2].profit is None and rows[2].quantity == 2
    reasons = sorted((r.line_no, r.reason) for r in spark.read.parquet(rejected).collect())
    assert reasons == [(n, r) for n, r in ((5, "field_count"), (6, "bad_value"), (7, "bad_value"), (8, "bad_value")) for _ in range(2)]
