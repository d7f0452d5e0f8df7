"""Exact co-occurrence counts for members of groups of any size.

Pair generation is quadratic in group size, so a single very long session could make it prohibitively expensive. Only
narrow (small) groups are exploded, at a bounded cost per row. Wide (large) groups are probed for candidates instead.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, salted_join, semi_join, union_all
from tillhouse.operators.picking import top_per_key
from tillhouse.operators.totals import sum_by_key
from tillhouse.storage.scratch import materialize

NARROW_LIMIT = 64

# Maximum number of a member's largest groups to skip during candidate generation. Does not affect the result.
_EXEMPT_COUNT = 100

_MEMBER_STRUCT = "struct(member, least, total)"
_PREFIX_EXPR = "slice(members, 1, size(members) - 1) AS members"
_LAST_MEMBER_EXPR = "element_at(members, -1)"


class Groups:
    """Distinct ``memberships``, prepared for co-occurrence counting.

    Each row has a ``group``, a ``member``, the member's group count (``total``) and its minimum support (``least``):
    the number of groups another member must share with it. A pair is pruned if either member's minimum support exceeds
    the other's group count.
    """

    def __init__(self, memberships: DataFrame, narrow_limit: int = NARROW_LIMIT):
        memberships = materialize(
            memberships.select("group", "member", "least", "total")
        )
        group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
        wide_sizes = materialize(group_sizes.filter(f"size > {narrow_limit}"))
        self.needs = materialize(memberships.drop("group").distinct())
        wide_memberships = lookup_join(
            memberships.select("group", "member"), wide_sizes, "group", "inner"
        )
        self.wide = None if wide_sizes.isEmpty() else materialize(wide_memberships)
        self.narrow = (
            lookup_join(memberships, wide_sizes, "group", "left_anti")
            .groupBy("group")
            .agg(F.expr(f"sort_array(collect_list({_MEMBER_STRUCT})) AS everyone"))
        )

    def pairs(self) -> DataFrame:
        """Return pairs ``a`` < ``b`` whose co-occurrence count (``together``) meets both members' minimum support."""
        exploded = self.narrow.selectExpr(
            "everyone", "posexplode(everyone) AS (position, a)"
        )
        narrow_pairs = _filter_feasible_pairs(
            exploded.selectExpr(
                "a", "explode(slice(everyone, position + 2, size(everyone))) AS b"
            ),
            1,
        )
        if self.wide is None:
            pair_counts = _with_both_members(
                sum_by_key(narrow_pairs, "a", "b"), self.needs
            )
            return pair_counts.filter("together >= needed").select("a", "b", "together")

        wide_counts = self.wide.groupBy("member").agg(F.count("*").alias("wide"))
        members = materialize(
            self.needs.join(wide_counts, "member", "left").fillna({"wide": 0})
        )
        partial_counts = sum_by_key(
            union_all([narrow_pairs, self._only_in_wide(members)]), "a", "b"
        )
        can_reach_min_support = "together + least(a_wide, b_wide) >= needed"
        candidates = materialize(
            _with_both_members(partial_counts, members).filter(can_reach_min_support)
        )
        pair_counts = union_all(
            [
                candidates.select("a", "b", "together", "needed"),
                self._shared_wide(candidates),
            ]
        )
        return (
            sum_by_key(pair_counts, "a", "b")
            .filter("together >= needed")
            .drop("needed")
        )

    def larger_sets(
        self, pairs: DataFrame, min_support: int, max_size: int
    ) -> Iterator[DataFrame]:
        """Yield the frequent itemsets (``members``) and their support (``together``) for sizes 3 to ``max_size``.

        ``pairs`` holds the frequent pairs at the same ``min_support``. As in Apriori, an itemset is counted only if
        all its subsets are frequent.
        """
        baskets = (
            self.narrow.selectExpr("everyone.member AS rest")
            .filter("size(rest) > 2")
            .groupBy("rest")
            .count()
        )
        narrow_itemsets = _extend_itemsets(
            _extend_itemsets(baskets.withColumn("members", F.slice("rest", 1, 0)))
        )
        frequent_itemsets = pairs.selectExpr("array(a, b) AS members")
        wide_itemsets = self.wide and self._grow_wide(
            self.wide.selectExpr("group", "array(member) AS members"), frequent_itemsets
        )
        for size in range(3, max_size + 1):
            candidates = materialize(
                generate_apriori_candidates(frequent_itemsets.select("members"), size)
            )
            if candidates.isEmpty():
                return
            prefixes = candidates.selectExpr(_PREFIX_EXPR).distinct()
            narrow_itemsets = semi_join(
                _extend_itemsets(
                    semi_join(narrow_itemsets.filter("size(rest) > 0"), prefixes)
                ),
                candidates,
            )
            occurrences = narrow_itemsets.selectExpr("members", "count AS together")
            if wide_itemsets is not None:
                wide_itemsets = self._grow_wide(wide_itemsets, candidates)
                occurrences = occurrences.union(
                    wide_itemsets.selectExpr("members", "1L")
                )
            frequent_itemsets = materialize(
                sum_by_key(occurrences, "members").filter(f"together >= {min_support}")
            )
            yield frequent_itemsets

    def _only_in_wide(self, members: DataFrame) -> DataFrame:
        """Use prefix filtering to generate candidates for pairs that co-occur only in wide groups.

        Both members of such a pair must reach their minimum support from wide groups alone. Their smallest shared
        group cannot be among either member's ``least - 1`` largest groups, so those groups can be skipped.
        """
        eligible = lookup_join(
            self.wide, members.filter("wide >= least"), "member", "inner"
        )
        skipped = top_per_key(
            eligible, ["member"], [F.desc("size"), "group"], _EXEMPT_COUNT
        ).filter("place < least")
        prefix_memberships = eligible.join(skipped, ["group", "member"], "left_anti")
        prefix_memberships = materialize(
            prefix_memberships.selectExpr("group", f"{_MEMBER_STRUCT} AS a")
        )
        return _filter_feasible_pairs(
            salted_join(
                prefix_memberships, prefix_memberships.toDF("group", "b"), "group"
            ).filter("a.member < b.member"),
            0,
        )

    def _shared_wide(self, candidates: DataFrame) -> DataFrame:
        """Return one row per pair and shared wide group, probing only the groups of the member that has fewer."""
        wide_candidates = candidates.filter("a_wide > 0 AND b_wide > 0")
        probe_members = wide_candidates.selectExpr(
            "a", "b", "if(a_wide < b_wide, a, b) AS member"
        )
        probes = salted_join(probe_members, self.wide, "member").withColumn(
            "member", F.expr("if(member = a, b, a)")
        )
        return semi_join(probes, self.wide.drop("size")).selectExpr(
            "a", "b", "1L AS together"
        )

    def _grow_wide(self, itemsets: DataFrame, candidates: DataFrame) -> DataFrame:
        """Find the candidates contained in each wide group by extending the group's itemsets by one member."""
        extensions = salted_join(
            itemsets,
            candidates.selectExpr(_PREFIX_EXPR, f"{_LAST_MEMBER_EXPR} AS member"),
            "members",
        )
        matched = semi_join(extensions, self.wide.drop("size"))
        return materialize(
            matched.selectExpr("group", "array_append(members, member) AS members")
        )


def generate_apriori_candidates(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate sorted itemsets (``members``) of the given size whose subsets of ``size - 1`` are all frequent."""
    left, right = (
        frequent_itemsets.selectExpr(_PREFIX_EXPR, f"{_LAST_MEMBER_EXPR} AS {name}")
        for name in "ab"
    )
    candidates = (
        salted_join(left, right, "members")
        .filter("a < b")
        .selectExpr("concat(members, array(a, b)) AS whole")
    )
    for index in range(size - 2):
        candidates = semi_join(
            candidates.selectExpr(
                "whole", f"array_remove(whole, whole[{index}]) AS members"
            ),
            frequent_itemsets,
        )
    return candidates.selectExpr("whole AS members")


def _filter_feasible_pairs(pairs: DataFrame, initial_count: int) -> DataFrame:
    """Keep pairs where each member's group count meets the other's minimum support."""
    feasible_pairs = pairs.filter("a.least <= b.total AND b.least <= a.total")
    return feasible_pairs.selectExpr(
        "a.member AS a", "b.member AS b", f"{initial_count}L AS together"
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset (``members``) with each remaining member of its group (``rest``)."""
    exploded = itemsets.selectExpr("*", "posexplode(rest) AS (position, next)")
    updated_cols = {
        "members": F.expr("array_append(members, next)"),
        "rest": F.expr("slice(rest, position + 2, size(rest))"),
    }
    return exploded.withColumns(updated_cols).drop("position", "next")


def _with_both_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add both members' columns, prefixed with ``a_`` and ``b_``, and the pair's minimum support (``needed``)."""
    for side in "ab":
        columns = [
            f"{name} AS {side}_{name}" for name in members.columns if name != "member"
        ]
        pairs = lookup_join(
            pairs, members.selectExpr(f"member AS {side}", *columns), side, "inner"
        )
    return pairs.withColumn("needed", F.greatest("a_least", "b_least"))
