"""Building landed lines for tests.

All ids, amounts and lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

LINE_SCHEMA = "arrival bigint, landing_date date, source_file string, line_no bigint, line string"
CUSTOMER_SCHEMA = "customer_id string, region string, segment string, delivery_date date, row_no int"
PRODUCT_SCHEMA = "product_id string, category string, unit_cost string, delivery_date date, row_no int"

DAY0 = dt.date(2026, 1, 1)


def event(n, **over):
    """A clean made-up event numbered n; keyword arguments override fields, REMOVE drops one."""
    e = {"event_id": f"E{n:012d}", "order_id": f"O{n:012d}", "customer_id": "C000000001",
         "product_id": "P00001", "event_time": "2026-01-01T10:00:00+00:00",
         "ingested_at": "2026-01-01T10:05:00+00:00", "status": "completed", "revenue": 10.5, "quantity": 1}
    for k, v in over.items():
        if v is REMOVE:
            e.pop(k, None)
        else:
            e[k] = v
    return json.dumps(e)


REMOVE = object()


def landed(files):
    """Rows of landed lines from [(day offset, [line, ...]), ...], one file each, in order."""
    rows, arrival = [], 0
    for i, (day, lines) in enumerate(files):
        landing = DAY0 + dt.timedelta(days=day)
        name = f"landing/orders/ingest_date={landing.isoformat()}/shard-{i:03d}.jsonl"
        for n, line in enumerate(lines, start=1):
            arrival += 1
            rows.append({"arrival": arrival, "landing_date": landing, "source_file": name,
                         "line_no": n, "line": line})
    return rows


def customers(*ids, day=-1):
    return [{"customer_id": c, "region": "North", "segment": "Consumer",
             "delivery_date": DAY0 + dt.timedelta(days=day), "row_no": i + 1} for i, c in enumerate(ids)]


def products(*ids, day=-1, cost="5.00"):
    return [{"product_id": p, "category": "Home", "unit_cost": cost,
             "delivery_date": DAY0 + dt.timedelta(days=day), "row_no": i + 1} for i, p in enumerate(ids)]


def frames(spark, rows, cust, prod):
    return (spark.createDataFrame(rows, LINE_SCHEMA), spark.createDataFrame(cust, CUSTOMER_SCHEMA),
            spark.createDataFrame(prod, PRODUCT_SCHEMA))
