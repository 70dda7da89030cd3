"""Backlogs against a plain loop, store hops against a walk over each customer's carts."""

import datetime as dt
import random

import pytest

from basketflow.operators import screening
from basketflow.plans import audits, core

START = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)


def plain_backlog(times, trigger, cap):
    loads = {}
    for t in times:
        k = int(t.timestamp() // trigger)
        loads[k] = loads.get(k, 0) + 1
    backlog = peak = most = 0
    for k in range(min(loads, default=0), max(loads, default=-1) + 1):
        backlog = max(0, backlog + loads.get(k, 0) - cap)
        most, peak = max(most, backlog), max(peak, loads.get(k, 0))
    return len(times), peak, most, backlog


@pytest.mark.parametrize("cap", [1, 50, 15_000])
def test_capacity_equals_a_plain_loop(spark, small, cap):
    found = {r.output: r for r in audits.stream_capacity_check(spark, small, cap).collect()}
    assert len(found) == 7
    for row in found.values():
        times = [r.timestamp.astimezone() for r in audits.read_messages(spark, small, row.topic).select("timestamp").collect()]
        assert row[4:] == plain_backlog(times, row.trigger_seconds, cap), row


def test_capacity_over_many_slices_and_silence(spark, monkeypatch):
    monkeypatch.setattr(screening, "INTERVALS_PER_SLICE", 7)
    rng = random.Random(2)
    times = [START + dt.timedelta(seconds=rng.choice([rng.random() * 60, 300 + rng.random() * 30, rng.random() * 4000])) for _ in range(900)]
    messages = spark.createDataFrame([("t", t) for t in times], "topic string, timestamp timestamp")
    outputs = spark.createDataFrame([(f"o{s}-{c}", "t", s, c) for s in (5, 30) for c in (1, 3, 20)] + [("none", "quiet", 5, 9)], "output string, topic string, trigger_seconds int, cap long")
    for row in screening.stream_capacity(messages, outputs).collect():
        assert row[4:] == (plain_backlog(times, row.trigger_seconds, row.cap) if row.topic == "t" else (0, 0, 0, 0)), row


def plain_hops(carts, minutes=10):
    users = {}
    for user, cart, time, location in carts:
        if None not in (user, time, location):
            users.setdefault(user, []).append((time, cart is not None, (cart or "").encode(), location.strip().casefold()))
    out = []
    for user, rows in users.items():
        rows.sort()
        hops = [((b[0] - a[0]).total_seconds(), b[0]) for a, b in zip(rows, rows[1:]) if a[3] != b[3] and (b[0] - a[0]).total_seconds() <= 60 * minutes]
        if hops:
            out.append((user, len(rows), len({r[3] for r in rows}), len(hops), min(hops)[0], min(t for _, t in hops)))
    return sorted(out)


def hops_of(spark, carts):
    return sorted((*r[:5], r.first_hop.astimezone(dt.timezone.utc)) for r in carts.collect())


def test_hops_equal_a_walk_over_the_carts(spark):
    """Made-up carts, many near the hour where slices meet, with ties and unnamed carts."""
    rng = random.Random(8)
    carts = set()
    for i in range(1500):
        time = START + dt.timedelta(hours=rng.randrange(4), minutes=rng.choice([0, 50, 55, 59, 30]), seconds=rng.randrange(60) // 20 * 20)
        carts.add((rng.choice(["u1", "u2", f"u{i % 90}", None]), rng.choice([f"c{i}", f"é{i}", None]), time, rng.choice(["Straße", " STRASSE", "North ", "north", "South", None])))
    df = spark.createDataFrame(list(carts), "user_id string, cart_id string, timestamp timestamp, location string")
    firsts = {(u, c, t): (u, c, t, l) for u, c, t, l in sorted(carts, key=str)}
    df = spark.createDataFrame(list(firsts.values()), df.schema)
    assert hops_of(spark, screening.store_hops(df)) == plain_hops(firsts.values())


def test_fraud_screen_over_the_tables(spark, odd):
    carts = core.clean_carts(spark, odd).select("user_id", "cart_id", "timestamp", "location").collect()
    rows = [(r.user_id, r.cart_id, r.timestamp and r.timestamp.astimezone(dt.timezone.utc), r.location) for r in carts]
    found = hops_of(spark, audits.fraud_screen(spark, odd))
    assert found == plain_hops(rows) and found
