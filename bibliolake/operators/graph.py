"""Network operators over group memberships (for example document, author).

* ``pairs_within`` lists every unordered pair of distinct members sharing a
  group. A group of n members yields n(n-1)/2 pairs, which a plain self-join
  would build in one task. Groups larger than ``SALT_MEMBERS`` are split:
  the left side is bucketed by a hash of the member and the right side is
  replicated once per bucket, so a hot group's pairs spread over many tasks.
  Ordinary groups get one bucket and are not replicated.
* ``linked_components`` and ``connected_components`` label every node with the
  smallest one it reaches, in a logarithmic number of rounds and without pairs.
* ``team_pagerank`` scores members by PageRank over shared groups, without
  pairs either, checkpointing the scores every step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibliolake.session import materialize, stored

# Members per bucket when a large group's pairs are spread over tasks.
SALT_MEMBERS = 2048


def pairs_within(memberships: DataFrame, group: str, member: str, a: str = "a", b: str = "b") -> DataFrame:
    """``(group, a, b)`` for every pair of distinct members of a group, a < b.

    ``memberships`` must hold distinct (group, member) rows.
    """
    sizes = memberships.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    sized = memberships.join(sizes, group).select(
        group, member, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(SALT_MEMBERS))).cast("int").alias("_buckets")
    )
    sized = materialize(sized)
    left = sized.select(
        group,
        F.col(member).alias(a),
        F.pmod(F.xxhash64(member), F.col("_buckets")).cast("int").alias("_salt"),
    )
    right = sized.select(
        group,
        F.col(member).alias(b),
        F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt"),
    )
    return left.join(right, [group, "_salt"]).where(F.col(a) < F.col(b)).select(group, a, b)


def weighted_edges(memberships: DataFrame, group: str, member: str, a: str, b: str, weight: str = "weight") -> DataFrame:
    """Undirected edges ``(a, b, weight)``: weight is the number of shared groups."""
    pairs = pairs_within(memberships, group, member, a, b)
    return pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias(weight))


def linked_components(edges: DataFrame, a: str, b: str, node: str = "node", component: str = "component") -> DataFrame:
    """``(node, component)``: the smallest node id that each node reaches over
    the links ``a`` - ``b``. Nodes without a link to another node are left out.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. That
    takes a number of rounds in the logarithm of the longest path and ends
    with one link from each node to the smallest of its component. Links are
    stored at each step, also so that a node with very many links is
    split over tasks in the joins.
    """
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links = stored(edges.where(F.col(a) != F.col(b)).select(high, low).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _to_smallest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        links = stored(links.distinct())
        near = _to_smallest(links)
        moved = near.where(F.col("v") != F.col("least")).select(F.col("v").alias("u"), F.col("least").alias("v"))
        links = stored(moved.unionByName(near.select("u", F.col("least").alias("v"))).distinct())
        before, state = state, links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias(node), F.col("v").alias(component))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link ``u``, ``v`` with ``least``, the smallest neighbour of ``u``."""
    return links.join(stored(links.groupBy("u").agg(F.min("v").alias("least"))), "u")


def connected_components(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """``(member, component)``: the smallest member id of each member's
    connected component, two members being linked when they share a group.

    Members are linked to the smallest member of each of their groups, so
    the number of links never exceeds the number of memberships.
    """
    m = stored(memberships.select(group, member).distinct())
    first = stored(m.groupBy(group).agg(F.min(member).alias("_first")))
    found = linked_components(m.join(first, group), member, "_first", node=member)
    return m.select(member).distinct().join(found, member, "left").select(
        member, F.coalesce("component", member).alias("component")
    )


def team_pagerank(
    memberships: DataFrame,
    group: str,
    member: str,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """PageRank ``(member, score)`` where members link to all others of their
    groups, once for each group they share; scores sum to 1.

    Links are never listed. A member passes its score on in equal shares, one
    for each other member of each of its groups, so what a member receives is
    the sum of all shares in its groups less its own. Members without any
    other member beside them spread their score uniformly, and the teleport
    share is uniform. Iterates until the summed absolute change is below
    ``tolerance``; raises an error if it never is.

    The groups are kept with their members and the members with their groups,
    so a step shuffles only shares: to their groups, and the groups' totals
    back to the members. No table of scores ever passes through the driver.
    """
    parts = int(memberships.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    others = (F.count(member).over(Window.partitionBy(group)) - 1).alias("_others")
    links = stored(memberships.select(group, member).distinct().select(group, member, others))
    nodes = stored(links.groupBy(member).agg(F.sum("_others").alias("_out"), F.count_if(F.col("_others") > 0).alias("_teams")))
    # Groups of one pass nothing on.
    shared = links.where("_others > 0")
    joined = shared.repartition(parts, member).groupBy(member).agg(F.collect_list(group).alias("_groups")).persist(StorageLevel.MEMORY_AND_DISK)
    teams = shared.repartition(parts, group).groupBy(group).agg(F.collect_list(member).alias("_members")).persist(StorageLevel.MEMORY_AND_DISK)
    n_nodes = nodes.count()
    state = nodes.withColumn("rank", F.lit(1.0 / max(n_nodes, 1)))
    lost = F.coalesce(F.sum(F.when(F.col("_out") == 0, F.col("rank"))), F.lit(0.0)).alias("lost")
    dangling = state.agg(lost).first()["lost"]
    share = F.when(F.col("_out") > 0, F.col("rank") / F.col("_out")).otherwise(0.0)
    for _ in range(max_iterations):
        base = (1.0 - damping + damping * dangling) / max(n_nodes, 1)
        # Merge joins, as a broadcast in each step would add up on the driver.
        passed = joined.join(state.select(member, share.alias("_share")).hint("merge"), member)
        totals = passed.select(F.explode("_groups").alias(group), "_share").groupBy(group).agg(F.sum("_share").alias("_total"))
        received = teams.join(totals.hint("merge"), group).select(F.explode("_members").alias(member), "_total")
        received = received.groupBy(member).agg(F.sum("_total").alias("_total"))
        rank = F.lit(base) + F.lit(damping) * F.coalesce(F.col("_total") - F.col("_teams") * share, F.lit(0.0))
        state = materialize(
            state.join(received.hint("merge"), member, "left")
            .select(member, "_out", "_teams", rank.alias("rank"), F.col("rank").alias("_before"))
        )
        change = state.agg(F.coalesce(F.sum(F.abs(F.col("rank") - F.col("_before"))), F.lit(0.0)).alias("change"), lost).first()
        dangling = change["lost"]
        if change["change"] < tolerance:
            joined.unpersist()
            teams.unpersist()
            return state.select(member, F.col("rank").alias("score"))
    raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")
