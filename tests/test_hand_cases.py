"""Small hand-worked cases for each way of answering "which account does this
card belong to?".  Keys are shortened to one letter."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlink.operators import enrich as E
from ledgerlink.schemas import ACCOUNTS, CARD_EVENTS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def cards_df(spark, rows):
    """rows: (seq, iban, amount)."""
    return spark.createDataFrame([(s, T0 + dt.timedelta(seconds=s), i, a) for s, i, a in rows],
                                 CARD_EVENTS)


def accounts_df(spark, rows):
    """rows: (seq, iban, identifier)."""
    return spark.createDataFrame([(s, T0 + dt.timedelta(seconds=s), i, d) for s, i, d in rows],
                                 ACCOUNTS)


@pytest.fixture
def join_case(spark):
    # Cards in order (A,10) (A,20) (B,0) (Z,4999); accounts in order (A,new) (B,b) (A,last) (C,c).
    cards = cards_df(spark, [(1, "A", 10), (2, "A", 20), (3, "B", 0), (4, "Z", 4999)])
    accounts = accounts_df(spark, [(11, "A", "new"), (12, "B", "b"), (13, "A", "last"),
                                   (14, "C", "c")])
    return cards, accounts


def test_join_fans_out_and_drops_unmatched(join_case):
    cards, accounts = join_case
    got = sorted(tuple(r) for r in E.enrich_join(cards, accounts).collect())
    assert got == sorted([("A", 10, "new"), ("A", 10, "last"), ("A", 20, "new"),
                          ("A", 20, "last"), ("B", 0, "b")])


def test_snapshot_takes_the_last_row_not_the_first_or_largest(join_case):
    _, accounts = join_case
    got = sorted(tuple(r) for r in E.last_wins_snapshot(accounts).collect())
    assert got == [("A", "last"), ("B", "b"), ("C", "c")]


def test_snapshot_keeps_a_null_identifier_on_the_last_row(spark):
    accounts = accounts_df(spark, [(1, "A", "old"), (2, "A", None), (3, None, "x")])
    assert [tuple(r) for r in E.last_wins_snapshot(accounts).collect()] == [("A", None)]


def test_lookup_fails_naming_the_missing_key(join_case):
    cards, accounts = join_case
    with pytest.raises(E.MissingKeyError, match="'Z'"):
        E.enrich_lookup(cards, accounts)


def test_lookup_failure_does_not_depend_on_later_filters(join_case):
    cards, accounts = join_case
    with pytest.raises(E.MissingKeyError):
        E.enrich_lookup(cards, accounts).where("identifier = 'b'").count()


def test_lookup_one_row_per_card_with_last_identifier(join_case, spark):
    cards, accounts = join_case
    got = sorted(tuple(r) for r in E.enrich_lookup(cards.where("iban <> 'Z'"), accounts).collect())
    assert got == [("A", 10, "last"), ("A", 20, "last"), ("B", 0, "b")]


def test_null_key_never_matches(spark):
    cards = cards_df(spark, [(1, None, 5), (2, "A", 6)])
    accounts = accounts_df(spark, [(3, None, "n"), (4, "A", "a")])
    assert [tuple(r) for r in E.enrich_join(cards, accounts).collect()] == [("A", 6, "a")]
    with pytest.raises(E.MissingKeyError, match="None"):
        E.enrich_lookup(cards, accounts)


def test_keys_compare_exactly(spark):
    # A leading space and a lower-case letter make different keys.
    cards = cards_df(spark, [(1, " A", 1), (2, "a", 2), (3, "A", 3)])
    accounts = accounts_df(spark, [(4, "A", "x")])
    assert [tuple(r) for r in E.enrich_join(cards, accounts).collect()] == [("A", 3, "x")]


# --------------------------------------------------------------------------- connected streams
# (seq, iban, side, amount, identifier) over three micro-batches.
STREAM = [
    [(1, "A", "account", None, "a0"), (2, "A", "card", 10, None), (3, "A", "card", 20, None)],
    [(4, "A", "account", None, "a1"), (5, "B", "card", 30, None), (6, "A", "account", None, "a2")],
    [(7, "A", "card", 0, None), (8, "A", "account", None, "a3"), (9, "C", "account", None, "c0")],
]
LATEST = [(4, "A", 20, "a1"), (6, "A", 20, "a2"), (8, "A", 0, "a3")]
NONZERO = [(4, "A", 20, "a1"), (6, "A", 20, "a2")]
MERGED = [("A", 0, "a3"), ("B", 30, ""), ("C", 0, "c0")]


def split_stream(spark, batches):
    rows = [r for b in batches for r in b]
    cards = cards_df(spark, [(s, i, a) for s, i, side, a, _ in rows if side == "card"])
    accounts = accounts_df(spark, [(s, i, d) for s, i, side, _, d in rows if side == "account"])
    return cards, accounts


@pytest.mark.parametrize("width", [None, 1, 2, 4])
def test_latest_card_state(spark, width):
    cards, accounts = split_stream(spark, STREAM)
    got = sorted(tuple(r) for r in E.latest_card_state(cards, accounts, width=width).collect())
    assert got == LATEST
    got = sorted(tuple(r) for r in
                 E.latest_card_state(cards, accounts, nonzero=True, width=width).collect())
    assert got == NONZERO


def test_latest_card_state_keeps_a_null_latest_amount(spark):
    # The latest earlier card has a null amount: it is used as is, not an older 7.
    cards = cards_df(spark, [(1, "A", 7), (2, "A", None)])
    accounts = accounts_df(spark, [(3, "A", "x")])
    assert [tuple(r) for r in E.latest_card_state(cards, accounts).collect()] == [(3, "A", None, "x")]
    assert E.latest_card_state(cards, accounts, nonzero=True).count() == 0


def test_merge_card_account(spark):
    cards, accounts = split_stream(spark, STREAM)
    merged = E.finish_merge(E.merge_card_account(E.connect_streams(cards, accounts)))
    assert sorted(tuple(r) for r in merged.collect()) == MERGED


@pytest.mark.parametrize("width", [None, 1, 3])
def test_as_of_account(spark, width):
    cards = cards_df(spark, [(2, "A", 1), (4, "A", 2), (6, "B", 3), (7, None, 4)])
    accounts = accounts_df(spark, [(1, "A", "x"), (3, "A", None), (5, "A", "z"), (8, "B", "b")])
    got = sorted(tuple(r) for r in E.as_of_account(cards, accounts, width=width).collect())
    assert got == [(2, "A", 1, "x", 1), (4, "A", 2, None, 3), (6, "B", 3, None, None),
                   (7, None, 4, None, None)]
