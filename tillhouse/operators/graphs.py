"""Iterative graph algorithms built from joins and aggregations. Each pass is materialized to scratch storage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.totals import sum_by_key
from tillhouse.storage.scratch import materialize, release

_STEPS_PER_PASS = 4
_PASSES_BY_VALUE = 3
_MODULARITY_TOLERANCE = 1e-12


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` in ``input_edges`` (``a``, ``b``) with its ``component`` and component ``size``.

    A component is identified by its lowest node ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest hash. Each pass removes a constant fraction of the nodes, so even long chains need few passes, and a hub's
    neighbours are never collected. The first passes use the lowest neighbour ID instead, which contracts a star at once.
    """
    edges = materialize(_normalise_edges(input_edges))
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        min_hash_neighbour = F.min(
            F.struct(F.xxhash64(F.lit(len(contractions)), "other"), "other")
        )["other"]
        representative = (
            F.min("other")
            if len(contractions) < _PASSES_BY_VALUE
            else min_hash_neighbour
        )
        contractions.append(
            materialize(neighbours.groupBy("node").agg(representative.alias("into")))
        )
        previous_edges = edges
        for endpoint in "ab":
            edges = (
                lookup_join(
                    edges, contractions[-1].toDF(endpoint, "into"), endpoint, "inner"
                )
                .drop(endpoint)
                .withColumnRenamed("into", endpoint)
            )
        edges = materialize(_normalise_edges(edges))
        release(previous_edges)

    roots = contractions[-1]
    for contraction in reversed(contractions[:-1]):
        roots = lookup_join(contraction, roots.toDF("into", "root"), "into").selectExpr(
            "node", "coalesce(root, into) AS into"
        )
    roots = materialize(roots)
    release(edges, *contractions)
    components = roots.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, "into").drop("into")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, accurate to a relative ``tolerance`` per node.

    ``edges`` holds distinct (``source``, ``target``) pairs without self-loops, with transition probabilities
    (``chance``) that sum to 1 per source. The random walk teleports to any node with probability ``1 - damping``, and
    always from a dangling node. ``nodes`` provides a positive initial score (``guess``), which need not be normalised.
    """
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.selectExpr("node", "0D AS score")
    # If an iteration changes no score by more than a fraction e, the remaining error is at most e times the mean length
    # of the walks ending at a node. This bounds that length, because every node receives a share of the teleports.
    walk_length_bound = (
        math.log((1 - damping) / num_nodes, damping) + 1 / (1 - damping) + 1
    )
    # Zero-probability self-loops keep every node in the result and carry its previous score forward.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D AS chance")
    edges = materialize(
        union_all([edges.select("source", "target", "chance"), self_loops])
    )

    scores = nodes.selectExpr("node", "double(guess) AS score")
    teleport_score = (1 - damping) * scores.agg(F.avg("score")).first()[0]
    while True:
        previous_scores = scores
        for _ in range(_STEPS_PER_PASS):
            scores = (
                lookup_join(
                    edges,
                    scores.selectExpr("node AS source", "score"),
                    "source",
                    "inner",
                )
                .groupBy(F.col("target").alias("node"))
                .agg(
                    (damping * F.expr("sum(score * chance)") + teleport_score).alias(
                        "score"
                    ),
                    F.expr("max(score) FILTER (WHERE source = target) AS before"),
                )
            )
        scores = materialize(scores)
        release(previous_scores)
        convergence_stats = scores.selectExpr(
            "sum(score)", "sum(before)", "max(abs(before / score - 1))"
        )
        total, previous_total, max_relative_change = convergence_stats.first()
        # Reserve half the tolerance for the error introduced by normalising the scores.
        if max_relative_change * walk_length_bound <= tolerance / 2:
            release(edges)
            return scores.select("node", (F.col("score") / total).alias("score"))
        # Redistribute the mass lost to dangling nodes in the last iteration, so the total score stops drifting.
        teleport_score += (previous_total - total) / num_nodes


def detect_communities(edges: DataFrame, resolution: float = 2.0) -> DataFrame:
    """Assign each ``node`` a ``community`` whose internal edge weight is well above that expected at random.

    ``edges`` has ``source``, ``target`` and ``weight`` columns, no self-loops, and lists each edge in both directions.
    Uses modularity-based label propagation (Barber and Clark, 2009): in each pass, every node joins the community where
    its edge weight most exceeds ``resolution`` times the expected weight, so a hub connected to everything does not
    absorb other nodes. In the first pass a node may only join a lower ID, which prevents label oscillation in pairs.

    Iterates until no node moves or modularity stops improving, then returns the best assignment.
    """
    edges = materialize(edges)
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes = materialize(degrees.withColumn("community", F.col("node")))
    total_degree = nodes.agg(F.sum("degree")).first()[0]
    best_assignment = nodes
    best_modularity = -math.inf
    while total_degree:
        reassigned = materialize(
            _reassign_communities(
                edges,
                nodes,
                resolution / total_degree,
                only_down=best_assignment is nodes,
            )
        )
        modularity, num_moved = reassigned.selectExpr(
            "sum(excess)", "count_if(has_moved)"
        ).first()
        if modularity <= best_modularity + _MODULARITY_TOLERANCE * total_degree:
            release(nodes, reassigned)
            break
        if best_assignment is not nodes:
            release(best_assignment)
        best_assignment = nodes
        best_modularity = modularity
        nodes = reassigned
        if not num_moved:
            release(reassigned)
            break
    release(edges)
    return best_assignment.select("node", "community")


def _reassign_communities(
    edges: DataFrame, nodes: DataFrame, expected_per_degree: float, only_down: bool
) -> DataFrame:
    """Return each node's next community and its ``excess`` weight (modularity contribution) in the previous one."""
    nodes = nodes.select("node", "degree", "community")
    neighbours = lookup_join(
        edges,
        nodes.selectExpr("node AS target", "community AS option"),
        "target",
        "inner",
    )
    current_communities = nodes.selectExpr("node", "community AS option", "0 AS weight")
    candidate_weights = sum_by_key(
        neighbours.selectExpr("source AS node", "option", "weight").union(
            current_communities
        ),
        "node",
        "option",
    )
    volumes = nodes.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    expected_weight = (
        expected_per_degree
        * F.col("degree")
        * F.expr("volume - if(option = community, degree, 0)")
    )
    should_move = "best.loss < least(0, -excess)" + (
        " AND best.option < community" if only_down else ""
    )
    return (
        lookup_join(
            lookup_join(candidate_weights, volumes, "option", "inner"),
            nodes,
            "node",
            "inner",
        )
        .withColumn("loss", expected_weight - F.col("weight"))
        .groupBy(*nodes.columns)
        .agg(
            F.expr("min(struct(loss, option)) AS best"),
            F.expr("-max(if(option = community, loss, NULL)) AS excess"),
        )
        .withColumn("has_moved", F.expr(should_move))
        .selectExpr(
            "node",
            "degree",
            "if(has_moved, best.option, community) AS community",
            "excess",
            "has_moved",
        )
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
