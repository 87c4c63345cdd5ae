"""Enrichment of card events with account data.

Three families answer "which account does this card belong to?" differently:

* :func:`enrich_join` -- inner equi-join, one row per matching pair (fans out on
  repeated account rows, drops cards without an account);
* :func:`enrich_lookup` -- one row per card from a last-wins snapshot of the
  accounts; a card without an account is an error;
* :func:`latest_card_state` -- the connected-streams form: each account row emits
  with the amount of the latest earlier card of its iban.

Keys compare exactly (case, spaces and Unicode count) and null never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.operators.ordered import DEFAULT_ROWS_PER_BLOCK, prefix_aggregate
from ledgerlink.session import checkpoint_root, work_dir


class MissingKeyError(LookupError):
    """A card's key has no account row in the snapshot."""


# --------------------------------------------------------------------------- snapshot
def last_wins_snapshot(accounts: DataFrame, key: str = "iban", value: str = "identifier",
                       order: str = "seq", extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null key: ``value`` (and ``extra`` columns) of the row with
    the largest ``order``.  A null value on that row stays null.

    A hash aggregate with map-side partial aggregation, so a hot key is combined
    before the shuffle.
    """
    cols = [value, *extra]
    latest = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols])).alias("_l")
    return (accounts.where(F.col(key).isNotNull())
            .groupBy(key).agg(latest)
            .select(key, *[F.col(f"_l.{c}").alias(c) for c in cols]))


# --------------------------------------------------------------------------- join
def enrich_join(cards: DataFrame, accounts: DataFrame, key: str = "iban") -> DataFrame:
    """Inner equi-join: every pair of a card and an account row with equal key.

    ``m`` cards and ``n`` accounts of one key give ``m x n`` rows.  Works with
    ``cards`` as a stream and ``accounts`` static, or both static.  The join
    strategy is left to the planner; adaptive execution broadcasts a side only
    when its measured size is under the configured threshold and splits skewed
    partitions of a hot key.
    """
    return (cards.select(key, "amount")
            .join(accounts.select(key, "identifier"), key, "inner")
            .select(key, "amount", "identifier"))


#: Rows of the input from which one block of :func:`in_blocks` takes its values.
BLOCK_ROWS_LOG2 = 19


def in_blocks(df: DataFrame, value: str, key: str = "iban") -> DataFrame:
    """The values of each key in sorted arrays: ``key``, ``block`` and ``values``, nulls last.

    A join of two such tables has one row for two blocks and not for each pair of rows, so the
    pairs of a key with many rows on both sides can be spread over tasks before they are made.
    A block takes its values from a stretch of the input, so that no array holds a whole hot key.
    """
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_ROWS_LOG2)
    nulls = F.array_repeat(F.lit(None).cast(df.schema[value].dataType), F.count_if(F.col(value).isNull()).cast("int"))
    return (df.where(F.col(key).isNotNull()).select(key, value, block.alias("block")).groupBy(key, "block")
            .agg(F.concat(F.sort_array(F.collect_list(value)), nulls).alias("values")))


# --------------------------------------------------------------------------- lookup
def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's checkpoint folder and read it from there,
    so a result used by several jobs (a check and the query it guards) is computed
    once and survives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in the cluster's checkpoint folder and read it from there.  A join
    with such a table shuffles both of its sides anew, so that adaptive execution can split the
    partition of a hot key; right behind an aggregation by the same key it cannot."""
    path = work_dir(df.sparkSession, "stored")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def missing_keys(cards: DataFrame, snapshot: DataFrame, key: str = "iban") -> DataFrame:
    """Distinct card keys (null included) with no row in ``snapshot``."""
    return cards.select(key).distinct().join(snapshot.select(key), key, "left_anti")


def require_keys(cards: DataFrame, snapshot: DataFrame, key: str = "iban") -> None:
    """Raise :class:`MissingKeyError` naming a card key absent from ``snapshot``.

    Runs as its own job over the distinct card keys, so the failure does not depend
    on how the enriched result is used afterwards (a later filter or a ``count``
    could otherwise prune a guard inside the plan).
    """
    found = missing_keys(cards, snapshot, key).limit(1).collect()
    if found:
        raise MissingKeyError(f"no account for {key} {found[0][0]!r}")


def lookup(cards: DataFrame, snapshot: DataFrame, key: str = "iban",
           columns: tuple[str, ...] = ("identifier",)) -> DataFrame:
    """Left join of cards with a one-row-per-key snapshot, adding ``_matched``
    (true when the key is in the snapshot, even if its value is null)."""
    snap = snapshot.select(key, *columns, F.lit(True).alias("_matched"))
    return (cards.join(snap, key, "left")
            .withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False))))


def enrich_lookup(cards: DataFrame, accounts: DataFrame, key: str = "iban",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per card with the identifier of its account's last row.

    Fails with :class:`MissingKeyError` if any card key (null, spaced and malformed
    ones included) has no account.  Repeated account rows never multiply cards.
    """
    snapshot = materialized(last_wins_snapshot(accounts, key))
    require_keys(cards, snapshot, key)
    return lookup(cards, snapshot, key).select(*keep, key, "amount", "identifier")


def route_lookup(cards: DataFrame, accounts: DataFrame, key: str = "iban") -> DataFrame:
    """Last-wins lookup that never fails: every card row with ``identifier`` and a
    ``route`` of ``output`` (key found) or ``quarantine`` (null or unknown key)."""
    snapshot = stored(last_wins_snapshot(accounts, key))
    return (lookup(cards, snapshot, key)
            .withColumn("route", F.when(F.col("_matched"), F.lit("output"))
                        .otherwise(F.lit("quarantine")))
            .drop("_matched"))


# --------------------------------------------------------------------------- tagged union
def connect_streams(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Merge card and account rows into one frame with a ``side`` tag.

    Columns ``seq, event_ts, iban, side, amount, identifier``; amount is null on
    account rows and identifier on card rows.  Works on batches and streams.
    """
    c = cards.select("seq", "event_ts", "iban", F.lit("card").alias("side"), "amount",
                     F.lit(None).cast("string").alias("identifier"))
    a = accounts.select("seq", "event_ts", "iban", F.lit("account").alias("side"),
                        F.lit(None).cast("int").alias("amount"), "identifier")
    return c.unionByName(a)


# --------------------------------------------------------------------------- as-of
def as_of_account(cards: DataFrame, accounts: DataFrame, key: str = "iban",
                  width: int | None = None,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Point-in-time lookup: each card gets the identifier and seq of the latest
    account row of its key with a smaller seq (``account_seq``); both null when
    there is none or the key is null.  Order is seq, never event time.  ``keep``
    adds card columns (such as ``event_ts``) to the output.
    """
    tagged = connect_streams(cards, accounts)
    account_struct = F.when(F.col("side") == "account",
                            F.struct(F.col("seq").alias("s"), F.col("identifier").alias("i")))
    keyed = prefix_aggregate(tagged.where(F.col(key).isNotNull()), account_struct, "_prev",
                             order="seq", keys=[key], how="max", width=width,
                             rows_per_block=rows_per_block)
    matched = (keyed.where(F.col("side") == "card")
               .select("seq", key, "amount", F.col("_prev.i").alias("identifier"),
                       F.col("_prev.s").alias("account_seq"), *keep))
    unkeyed = (cards.where(F.col(key).isNull())
               .select("seq", key, "amount", F.lit(None).cast("string").alias("identifier"),
                       F.lit(None).cast("long").alias("account_seq"), *keep))
    return matched.unionByName(unkeyed)


# --------------------------------------------------------------------------- card state
def latest_card_state(cards: DataFrame, accounts: DataFrame, key: str = "iban",
                      nonzero: bool = False, width: int | None = None,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Backward as-of join on arrival order, account side driving.

    Each account row (copies included) whose key has a card with a smaller seq
    emits ``seq`` (the account's), ``iban``, the ``amount`` of the card with the
    largest smaller seq (null stays null) and the account's ``identifier``.  Card
    rows never emit.  With ``nonzero`` a latest amount of 0 or null emits nothing
    (an older amount is never used instead).
    """
    return latest_card_state_tagged(connect_streams(cards, accounts), key, nonzero, width,
                                    rows_per_block)


def latest_card_state_tagged(tagged: DataFrame, key: str = "iban", nonzero: bool = False,
                             width: int | None = None,
                             rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """:func:`latest_card_state` over a tagged union (see :func:`connect_streams`)."""
    tagged = tagged.where(F.col(key).isNotNull())
    card_struct = F.when(F.col("side") == "card",
                         F.struct(F.col("seq").alias("s"), F.col("amount").alias("a")))
    keyed = prefix_aggregate(tagged, card_struct, "_prev", order="seq", keys=[key],
                             how="max", width=width, rows_per_block=rows_per_block)
    out = (keyed.where((F.col("side") == "account") & F.col("_prev").isNotNull())
           .select("seq", key, F.col("_prev.a").alias("amount"), "identifier"))
    if nonzero:
        out = out.where(F.col("amount").isNotNull() & (F.col("amount") != 0))
    return out


def merge_card_account(tagged: DataFrame, key: str = "iban") -> DataFrame:
    """One merged record per key from a tagged union: ``amount`` of the latest card
    (0 when the key has no card), ``identifier`` of the latest account row (the
    empty string when it has none).  Nulls on those latest rows stay null.

    Plain aggregates (max of a ``(seq, value)`` struct per side), so the same
    expression serves a batch and a stateful streaming aggregation.
    """
    card = F.max(F.when(F.col("side") == "card",
                        F.struct(F.col("seq").alias("s"), F.col("amount").alias("v"))))
    account = F.max(F.when(F.col("side") == "account",
                           F.struct(F.col("seq").alias("s"), F.col("identifier").alias("v"))))
    return (tagged.where(F.col(key).isNotNull())
            .groupBy(key).agg(card.alias("_card"), account.alias("_account")))


def finish_merge(merged: DataFrame, key: str = "iban") -> DataFrame:
    """Apply the defaults to :func:`merge_card_account` output."""
    return merged.select(
        key,
        F.when(F.col("_card").isNull(), F.lit(0)).otherwise(F.col("_card.v")).alias("amount"),
        F.when(F.col("_account").isNull(), F.lit("")).otherwise(F.col("_account.v"))
        .alias("identifier"))
