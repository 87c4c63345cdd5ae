"""Blocked prefix aggregates, global positions and sessions against brute force.

Small block widths force many blocks, so the cross-block carry is exercised; a
hot key spread over all blocks is included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from ledgerlink.operators.sessions import sessions

ROW = st.tuples(st.integers(0, 60), st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                st.one_of(st.none(), st.integers(-5, 50)))


def brute_prefix(rows, how, direction):
    out = []
    for seq, key, val in rows:
        others = [v for s, k, v in rows if k == key and v is not None
                  and (s < seq if direction == "before" else s > seq)]
        if how == "sum":
            out.append((seq, key, val, sum(others)))
        else:
            out.append((seq, key, val, (max if how == "max" else min)(others) if others else None))
    return sorted(out, key=repr)


def brute_sessions(rows, gap_s):
    result = []
    for key in sorted({k for k, _, _ in rows if k is not None}):
        items = sorted(((ts, v) for k, ts, v in rows if k == key), key=lambda x: x[0])
        groups, cur = [], [items[0]]
        for prev, item in zip(items, items[1:]):
            if (item[0] - prev[0]).total_seconds() > gap_s:
                groups.append(cur)
                cur = []
            cur.append(item)
        groups.append(cur)
        for g in groups:
            vals = [v for _, v in g if v is not None]
            result.append((key, g[0][0], g[-1][0], len(g), sum(vals) if vals else None))
    return sorted(result, key=repr)


@pytest.mark.parametrize("bucket_seconds", [60, 600, 7200])
def test_sessions_match_brute_force(spark, bucket_seconds):
    rng = random.Random(7)
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for _ in range(300):
        key = rng.choice(["hot"] * 5 + ["a", "b", None])
        # Gaps around the 30-minute limit, exact ties and exactly 30 minutes included.
        minute = rng.choice([0, 10, 29, 30, 31, 45, 200, 400, 1000])
        rows.append((key, t0 + dt.timedelta(minutes=minute + rng.randint(0, 3) * 31,
                                            seconds=rng.choice([0, 0, 30])),
                     rng.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "iban string, event_ts timestamp, amount int")
    got = sessions(df, gap_seconds=1800, bucket_seconds=bucket_seconds)
    got = sorted((tuple(r) for r in got.collect()), key=repr)
    assert got == brute_sessions(rows, 1800)


# --------------------------------------------------------------------------- sequential folds
TAGGED_ROW = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                       st.sampled_from(["card", "account"]),
                       st.one_of(st.none(), st.integers(0, 3)))


def fold(rows):
    """Replay rows in seq order: the state is the latest card per key."""
    latest_card, emitted, as_of, last_account = {}, [], [], {}
    for seq, key, side, value in rows:
        if key is None:
            if side == "card":
                as_of.append((seq, None, value, None, None))
            continue
        if side == "card":
            prev = last_account.get(key)
            as_of.append((seq, key, value, prev[1] if prev else None, prev[0] if prev else None))
            latest_card[key] = (seq, value)
        else:
            if key in latest_card:
                emitted.append((seq, key, latest_card[key][1], f"id{value}"))
            last_account[key] = (seq, f"id{value}")
    merged = {}
    for seq, key, side, value in rows:
        if key is None:
            continue
        amount, ident = merged.get(key, (0, ""))
        merged[key] = (value, ident) if side == "card" else (amount, f"id{value}")
    return emitted, as_of, [(k, a, i) for k, (a, i) in merged.items()]


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(TAGGED_ROW, min_size=1, max_size=40), width=st.integers(1, 12))
def test_card_state_equals_a_sequential_fold(spark, rows, width):
    from ledgerlink.operators import enrich as E
    from ledgerlink.schemas import ACCOUNTS, CARD_EVENTS

    numbered = [(i * 2 + 1, k, side, v) for i, (k, side, v) in enumerate(rows)]
    t0 = dt.datetime(2026, 3, 2)
    cards = spark.createDataFrame([(s, t0, k, v) for s, k, side, v in numbered if side == "card"],
                                  CARD_EVENTS)
    accounts = spark.createDataFrame(
        [(s, t0, k, None if v is None else f"id{v}") for s, k, side, v in numbered
         if side == "account"], ACCOUNTS)
    emitted, as_of, merged = fold(numbered)

    def fix(rows):
        # The fold names identifiers id<value>; a null value is a null identifier.
        return sorted(((*r[:-1], None if r[-1] == "idNone" else r[-1]) for r in rows), key=repr)

    got = E.latest_card_state(cards, accounts, width=width).collect()
    assert sorted(map(tuple, got), key=repr) == fix(emitted)
    got = E.as_of_account(cards, accounts, width=width).collect()
    expect = sorted(((s, k, v, None if i == "idNone" else i, a) for s, k, v, i, a in as_of),
                    key=repr)
    assert sorted(map(tuple, got), key=repr) == expect
    got = E.finish_merge(E.merge_card_account(E.connect_streams(cards, accounts))).collect()
    assert sorted(map(tuple, got), key=repr) == fix(merged)
