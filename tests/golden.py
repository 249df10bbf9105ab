"""A small hand-built event stream covering duplicates, late arrivals and the alert rules.

The events, customers and amounts are made up for the tests.
"""

from datetime import datetime, timezone

from subscriber_insights import schema as S

CUSTOMERS = {1: ("DSL", 12), 2: ("Fiber", 24), 3: ("Fiber", 3), 4: ("DSL", 60), 5: ("Fiber", 36)}


def _t(hh, mm):
    return datetime(2026, 9, 15, hh, mm, tzinfo=timezone.utc)


def _id(n):
    return f"00000000-0000-4000-8000-{n:012d}"


def _payload(**kw):
    return tuple(kw.get(f.name) for f in S.PAYLOAD.fields)


# (seq, id number, hour, minute, customer, type, payload)
ROWS = [
    (1, 1, 9, 0, 1, "usage", _payload(data_gb=1.5, minutes=30)),
    (2, 2, 9, 10, 1, "invoice", _payload(invoice_id="INV-100001", amount=70.5, status="issued")),
    (3, 3, 9, 20, 1, "payment", _payload(amount=70.5, status="failed", method="card")),
    (4, 3, 9, 20, 1, "payment", _payload(amount=70.5, status="failed", method="card")),
    (5, 4, 10, 0, 1, "usage", _payload(data_gb=2.5, minutes=10)),
    (6, 5, 9, 30, 2, "payment", _payload(amount=29.49, status="failed", method="card")),
    (7, 6, 10, 10, 2, "payment", _payload(amount=29.49, status="failed", method="card")),
    (8, 7, 10, 20, 2, "payment", _payload(amount=29.49, status="paid", method="card")),
    (9, 8, 10, 30, 3, "payment", _payload(amount=50.0, status="failed", method="bank")),
    (10, 9, 10, 40, 4, "invoice", _payload(invoice_id="INV-100002", amount=99.99, status="issued")),
    (11, 10, 8, 0, 4, "support_call", _payload(reason="billing", resolution_minutes=12)),
    (12, 11, 11, 0, 5, "plan_change", _payload(from_plan="Fiber", to_plan="Fiber", reason="customer_request")),
    (13, 12, 11, 10, 5, "usage", _payload(data_gb=4.0, minutes=0)),
]


def rows(seqs=None):
    out = []
    for seq, n, hh, mm, cust, typ, payload in ROWS:
        if seqs is not None and seq not in seqs:
            continue
        service, tenure = CUSTOMERS[cust]
        out.append((seq, _id(n), _t(hh, mm), typ, cust, ("Month", service, "card", tenure), payload))
    return out


def events(spark, seqs=None):
    return spark.createDataFrame(rows(seqs), S.EVENT)
