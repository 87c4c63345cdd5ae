"""Connected components of keys linked by shared values.

Two ibans belong to one holder when a chain of shared identifiers joins them.
The identifier links are first turned into a sparse graph on ibans -- each
identifier contributes a star from its smallest iban to its other ibans, never all
pairs -- and the components are then found with the alternating *large-star* /
*small-star* rounds of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014), which converge in O(log^2 n) rounds.  Each round is a few
joins and aggregates; the edge set is checkpointed between rounds to keep the
lineage short and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import checkpoint_root


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = both.groupBy("u").agg(F.min("v").alias("m")) \
        .withColumn("m", F.least("m", "u"))
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger to the smaller endpoint.
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    to_min = oriented.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = low.select("u", F.col("m").alias("v"))
    return (to_min.unionByName(self_to_min)
            .where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .distinct())


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number and order-free hash of the edges: equal for equal edge sets."""
    code = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("u"), F.bit_xor(code), F.sum(code.bitwiseAND(0xFFFFFFFF))).first())


def components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` for every end of the edges ``u, v``, where ``component`` is
    the smallest node of the node's connected component.  An edge from a node to itself
    links nothing.  Raises if the rounds do not converge within ``max_rounds``."""
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges).where(F.col("u") != F.col("v")).checkpoint()
    before = _digest(current)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        after = _digest(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # At convergence every component is a star around its smallest node.
    return (_undirected(current).groupBy("u").agg(F.min("v").alias("_least"))
            .select(F.col("u").alias("node"), F.least("u", "_least").alias("component")))


def shared_value_clusters(links: DataFrame, key: str = "iban",
                          value: str = "identifier") -> DataFrame:
    """Cluster keys that share a value directly or through chains.

    ``links`` rows link ``key`` to ``value``; rows with a null key or a null or
    empty value are ignored.  Returns ``key, cluster`` (the smallest key of the
    cluster, by byte order) and ``cluster_size`` (keys in the cluster); a key with
    no shared value is its own cluster of size 1.
    """
    usable = (links.where(F.col(key).isNotNull() & F.col(value).isNotNull()
                          & (F.col(value) != ""))
              .select(key, value).distinct())
    hub = usable.groupBy(value).agg(F.min(key).alias("_hub"))
    edges = (usable.join(hub, value)
             .select(F.col(key).alias("u"), F.col("_hub").alias("v"))
             .where(F.col("u") != F.col("v")))
    nodes = usable.select(F.col(key).alias("_key")).distinct()
    comp = (nodes.join(components(edges), F.col("_key") == F.col("node"), "left")
            .select(F.col("_key").alias("node"), F.coalesce("component", "_key").alias("component")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias(key), F.col("component").alias("cluster"),
                    "cluster_size"))
