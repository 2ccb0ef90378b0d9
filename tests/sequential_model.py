"""A line-by-line model of the incremental load, written for clarity, not speed.

The Spark plans compute every batch at once; this model walks the landed
lines one batch at a time, exactly as an operator would describe the load,
and is used by the tests as an independent statement of the rules on small
hand-built inputs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re

STATUSES = ("completed", "returned", "cancelled")
TEXT_FIELDS = (
    "event_id", "order_id", "customer_id", "product_id",
    "event_time", "ingested_at", "status",
)


class _Malformed(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Malformed("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise _Malformed(name)


def parse_line(line: str):
    """The JSON object of a line, or None when the line is not one strict object."""
    try:
        obj = json.loads(line, object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, _Malformed):
        return None
    return obj if isinstance(obj, dict) else None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _valid_date(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text[:10]):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def _cents(v):
    return decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def measure_reason(obj):
    for name in ("revenue", "quantity", "status"):
        v = obj.get(name)
        if v is None:
            return f"missing field: {name}"
        if name == "status":
            if not isinstance(v, str):
                return "invalid type: status"
            if v not in STATUSES:
                return "invalid measure or status"
        else:
            if not _is_number(v):
                return f"invalid type: {name}"
            if name == "revenue" and v < 0:
                return "invalid measure or status"
            if name == "quantity" and (v <= 0 or v != math.floor(v)):
                return "invalid measure or status"
    return None


def reference_reason(obj, customers, products):
    for name, known, label in (
        ("customer_id", customers, "customer"),
        ("product_id", products, "product"),
    ):
        v = obj.get(name)
        if v is None:
            return f"missing field: {name}"
        if not isinstance(v, str) or v not in known:
            return f"unknown {label}"
    return None


def known_keys(deliveries, key, day):
    return {r[key] for r in deliveries if r["delivery_date"] <= day}


def run_load(lines, customer_master, product_master, state=None):
    """Run the load batch by batch.

    ``lines`` are dicts with arrival, landing_date, source_file, line_no, line.
    ``state`` carries archive, fact, quarantine and history between passes.
    Returns (batch_rows, state).
    """
    state = state or {"archive": {}, "fact": {}, "quarantine": {}, "history": []}
    files = {}
    for ln in sorted(lines, key=lambda r: r["arrival"]):
        files.setdefault(ln["source_file"], []).append(ln)
    rows = []
    for source_file, batch in files.items():
        day = batch[0]["landing_date"]
        customers = known_keys(customer_master, "customer_id", day)
        products = known_keys(product_master, "product_id", day)
        archive = dict(state["archive"])
        fact = dict(state["fact"])
        quarantine = dict(state["quarantine"])
        new_orders = set()
        conflict = False
        inserted = duplicates = rejected = 0
        for ln in batch:
            obj = parse_line(ln["line"])
            line_key = f"line-{ln['source_file']}:{ln['line_no']}"
            reason = None
            if obj is None:
                reason, key = "malformed json", line_key
            elif not isinstance(obj.get("event_id"), str):
                reason, key = "missing field: event_id", line_key
            else:
                key = obj["event_id"]
                if key in archive:
                    duplicates += 1
                    continue
                if obj.get("ingested_at") is None:
                    reason = "missing field: ingested_at"
                else:
                    archive[key] = (ln["line"], obj["ingested_at"], ln["arrival"])
                    reason = measure_reason(obj) or reference_reason(obj, customers, products)
                    if reason is None:
                        oid = obj.get("order_id")
                        if not isinstance(oid, str) or oid == "":
                            reason = "missing field: order_id"
                    if reason is None:
                        et = obj.get("event_time")
                        if et is None:
                            reason = "missing field: event_time"
                        elif _valid_date(et) is None:
                            reason = "invalid type: event_time"
                    if reason is None:
                        oid = obj["order_id"]
                        if oid in fact or oid in new_orders:
                            conflict = True
                        new_orders.add(oid)
                        fact[oid] = {
                            "order_id": oid, "event_id": key,
                            "customer_id": obj["customer_id"], "product_id": obj["product_id"],
                            "order_date": _valid_date(obj["event_time"]), "status": obj["status"],
                            "revenue": _cents(obj["revenue"]), "quantity": int(obj["quantity"]),
                            "landing_date": ln["landing_date"],
                        }
                        inserted += 1
                        continue
            rejected += 1
            quarantine[key] = (reason, ln["line"])
        if conflict:
            rows.append({"source_file": source_file, "committed": False, "received": len(batch),
                         "inserted": None, "duplicates": None, "rejected": None,
                         "fact_orders": len(state["fact"])})
            continue
        state = {"archive": archive, "fact": fact, "quarantine": quarantine,
                 "history": state["history"] + [(len(batch), inserted, duplicates, rejected)]}
        rows.append({"source_file": source_file, "committed": True, "received": len(batch),
                     "inserted": inserted, "duplicates": duplicates, "rejected": rejected,
                     "fact_orders": len(fact)})
    return rows, state


def silver_model(lines, customers, products):
    """Silver cleansing line by line: returns (clean, rejected, duplicates, events)."""
    clean, rejected, seen, duplicates, events = [], [], set(), 0, 0
    for ln in sorted(lines, key=lambda r: r["arrival"]):
        obj = parse_line(ln["line"])
        if obj is None:
            continue
        events += 1
        oid = obj.get("order_id")
        if not isinstance(oid, str) or oid == "":
            rejected.append((ln["arrival"], "missing field: order_id"))
            continue
        if oid in seen:
            duplicates += 1
            continue
        seen.add(oid)
        reason = _silver_reason(obj, customers, products)
        if reason:
            rejected.append((ln["arrival"], reason))
        else:
            clean.append(ln["arrival"])
    return clean, rejected, duplicates, events


def _silver_number(v, name):
    if v is None:
        return None, f"missing field: {name}"
    if _is_number(v):
        return v, None
    if isinstance(v, str):
        if name == "revenue" and re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*", v):
            return float(v), None
        if name == "quantity" and re.fullmatch(r"[0-9]+", v):
            return int(v), None
    return None, f"invalid type: {name}"


def _silver_reason(obj, customers, products):
    rev, err = _silver_number(obj.get("revenue"), "revenue")
    if err:
        return err
    if rev < 0:
        return "invalid measure or status"
    qty, err = _silver_number(obj.get("quantity"), "quantity")
    if err:
        return err
    if int(qty) <= 0:
        return "invalid measure or status"
    for name, known, label in (("customer_id", customers, "customer"), ("product_id", products, "product")):
        v = obj.get(name)
        if v is None:
            return f"missing field: {name}"
        if v not in known:
            return f"unknown {label}"
    return None
