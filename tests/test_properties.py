"""Properties: the set-based summary equals a sequential per-event fold, and folding any
split of the stream batch by batch gives the same summaries.

Event sequences are generated; the ids, customers and amounts are made up for the test.
"""

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from compare import same_rows, spark_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from subscriber_insights import schema as S
from subscriber_insights.operators import dedup, operations

TYPES = ["usage", "invoice", "payment", "support_call", "plan_change"]
BASE = datetime(2026, 9, 1, tzinfo=timezone.utc)

event = st.tuples(
    st.integers(1, 3),  # customer
    st.sampled_from(TYPES),
    st.sampled_from([None, "paid", "failed", "issued"]),
    st.one_of(st.none(), st.sampled_from([10.0, 70.5, 29.49, 0.5, 2.5])),
    st.integers(0, 500),  # minutes after BASE
    st.booleans(),  # re-send an earlier id instead of a new one
)


def build(spec):
    rows, ids = [], []
    for seq, (cust, typ, status, amount, minutes, resend) in enumerate(spec, start=1):
        if resend and ids:
            original = rows[ids[seq % len(ids)]]
            rows.append((seq, *original[1:]))
            continue
        payload = tuple(
            {"status": status, "amount": amount}.get(f.name) for f in S.PAYLOAD.fields
        )
        ids.append(len(rows))
        rows.append(
            (seq, f"00000000-0000-4000-8000-{seq:012d}", BASE + timedelta(minutes=minutes), typ, cust,
             ("Month", "DSL", "card", 12), payload)
        )
    return rows


def fold(rows):
    """The per-event upsert: skip seen ids, add counters, keep the newest non-null values."""
    seen, state = set(), {}
    for seq, eid, ts, typ, cust, _, payload in sorted(rows, key=lambda r: r[0]):
        if eid in seen:
            continue
        seen.add(eid)
        status, amount = payload[4], payload[3]
        failed = typ == "payment" and status == "failed"
        level = "high" if failed else "normal"
        amt = None if amount is None else Decimal(str(amount)).quantize(Decimal(1), ROUND_HALF_UP)
        old = state.get(cust)
        if old is None:
            state[cust] = [ts, typ, status, amt, int(failed), level, 1]
            continue
        total = old[4] + int(failed)
        state[cust] = [
            ts, typ, status if status is not None else old[2], amt if amt is not None else old[3],
            total, "high" if total >= 2 else level, old[6] + 1,
        ]
    return [(c, *v) for c, v in state.items()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=14), st.integers(0, 14))
def test_summary_equals_fold_and_split_merge(spark, spec, cut):
    rows = build(spec)
    events = spark.createDataFrame(rows, S.EVENT)
    whole = operations.customer_operations(dedup.first_arrivals(events)).select(*S.OPERATIONS_COLUMNS)
    assert same_rows(spark_rows(whole), [tuple(spark_rows(spark.createDataFrame([r], S.OPERATIONS))[0]) for r in fold(rows)])

    head = spark.createDataFrame([r for r in rows if r[0] <= cut], S.EVENT)
    tail = spark.createDataFrame([r for r in rows if r[0] > cut], S.EVENT)
    first = operations.customer_operations(dedup.first_arrivals(head))
    fresh = dedup.unprocessed_events(dedup.first_arrivals(tail), dedup.first_arrivals(head).select("event_id"))
    merged = operations.merge_operations(first, operations.customer_operations(fresh))
    assert same_rows(spark_rows(merged), spark_rows(whole))
    again = operations.merge_operations(merged, operations.customer_operations(fresh.limit(0)))
    assert same_rows(spark_rows(again), spark_rows(whole))
