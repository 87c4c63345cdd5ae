"""Reports whose results are approximate or have no single SQL statement: they
are checked against their error bounds or against brute force in Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlink.operators.exports import apply_export
from ledgerlink.operators.logs import error_keys, metric_readings, parse_records
from ledgerlink.plans import accounts


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


# --------------------------------------------------------------------------- clusters
def test_identity_clusters_match_union_find(spark, data_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ident = defaultdict(set)
    for r in table(data_dir, "accounts"):
        if r["iban"] is not None and r["identifier"] not in (None, ""):
            by_ident[r["identifier"]].add(r["iban"])
            parent.setdefault(r["iban"], r["iban"])
    for ibans in by_ident.values():
        first, *rest = sorted(ibans)
        for other in rest:
            a, b = find(first), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for iban in parent:
        members[find(iban)].append(iban)
    expected = {i: (min(m, key=lambda s: s.encode()), len(m))
                for m in members.values() for i in m}
    got = {r.iban: (r.cluster, r.cluster_size)
           for r in accounts.account_identity_clusters(spark, data_dir).collect()}
    assert got == expected


def test_clusters_follow_chains(spark):
    from ledgerlink.operators.clusters import shared_value_clusters
    links = spark.createDataFrame(
        [("d", "x"), ("c", "x"), ("c", "y"), ("b", "y"), ("b", "z"), ("a", "z"),
         ("e", "w"), ("f", ""), ("g", None), (None, "x")], "iban string, identifier string")
    got = sorted(tuple(r) for r in shared_value_clusters(links).collect())
    assert got == [("a", "a", 4), ("b", "a", 4), ("c", "a", 4), ("d", "a", 4), ("e", "e", 1)]


# --------------------------------------------------------------------------- exports
def brute_exports(data_dir):
    import re
    rows = [r for r in parse_rows(data_dir)]
    files = sorted({r["file_name"] for r in table(data_dir, "account_file_lines")},
                   key=lambda f: (re.search(r"\d{4}-\d{2}-\d{2}", f).group(0), f))
    snaps = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["line_no"]):
        snaps[r["file_name"]][r["iban"]] = r["identifier"]
    state = defaultdict(dict)
    for f in files:
        series = re.sub(r"\d{4}-\d{2}-\d{2}", "", f)
        old = state[series]
        state[series] = {iban: (ident, old[iban][1] if iban in old and old[iban][0] == ident else f)
                         for iban, ident in snaps[f].items()}
    return Counter((s, i, d, since) for s, m in state.items() for i, (d, since) in m.items())


def parse_rows(data_dir):
    out = []
    for r in table(data_dir, "account_file_lines"):
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or text == "":
            continue
        parts = text.split(",")
        if len(parts) == 2:
            out.append({"file_name": r["file_name"], "line_no": r["line_no"],
                        "iban": parts[0] or None, "identifier": parts[1] or None})
    return out


def test_applying_an_export_twice_changes_nothing(spark):
    table_df = spark.createDataFrame(
        [("s", "1", "a", "f1"), ("s", "2", None, "f1"), ("t", "9", "z", "f0")],
        "series string, iban string, identifier string, since_file string")
    export = spark.createDataFrame(
        [("s", "f2", "1", "a"), ("s", "f2", "2", None), ("s", "f2", "3", "c")],
        "series string, file_name string, iban string, identifier string")
    once = apply_export(table_df, export)
    twice = apply_export(once, export)
    expected = {("s", "1", "a", "f1"), ("s", "2", None, "f1"), ("s", "3", "c", "f2"),
                ("t", "9", "z", "f0")}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


# --------------------------------------------------------------------------- logs
def log_df(spark, messages, logger="enrich.source"):
    t = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(i, t, "INFO", logger, "main", m) for i, m in enumerate(messages)],
        "line_id long, logged_at timestamp, level string, logger string, thread string, "
        "message string")


def test_log_records_edge_cases(spark):
    # Log lines made up for the test, several deliberately malformed.
    msgs = [
        "cardEvent: iban=X1 amount=5",
        "cardEvent: iban=X2 amount=abc amount=5",      # text before the first ' amount='
        "cardEvent: iban=X3 amount=99999999999",       # does not fit INT
        "cardEvent: iban= amount=5",                    # empty iban
        "cardEvent: iban=X4 amount=-7",
        "cardEvent: iban=X5 amount=5 ",                 # something follows the amount
        "cardevent: iban=X6 amount=5",                  # case matters
        "cardAccountEnrichedElement: iban=Y1 amount=3 identifier=",
        "cardAccountEnrichedElement: iban=Y2 amount=3 identifier=a b\nc",
        "cardAccountEnrichedElement: iban=Y 3 amount=4 identifier=AC amount=1",
    ]
    got = sorted(tuple(r)[2:] for r in parse_records(log_df(spark, msgs)).collect())
    assert got == sorted([("card", "X1", 5, None), ("card", "X4", -7, None),
                          ("enriched", "Y1", 3, ""), ("enriched", "Y2", 3, "a b\nc"),
                          ("enriched", "Y 3", 4, "AC amount=1")])


def test_metric_readings_and_error_keys(spark):
    # Reporter and error lines made up for the test.
    metrics = log_df(spark, ["a.b = 1.5", "x = -2", "==========", "y = 1.", "z =  3",
                             "sp ace = 1", "m = 7\n"], logger="enrich.metrics")
    assert sorted((r.metric, r.value) for r in metric_readings(metrics).collect()) == \
        [("a.b", 1.5), ("x", -2.0)]
    errors = log_df(spark, ["key not found: K1", "task failed: no account for iban K2\n  at x",
                            "lookup deadline exceeded iban=K3 after 100 ms", "Key not found: K4"])
    assert sorted((r.iban, r.kind) for r in error_keys(errors).collect()) == \
        [("K1", "missing"), ("K2", "missing"), ("K3", "deadline")]
