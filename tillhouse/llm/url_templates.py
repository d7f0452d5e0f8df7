"""URL classification using static rules, falling back to path templates learned from labelled pages.

Each host's paths form a tree, which is generalised from the root down:

- numbers and long hexadecimal IDs within a segment become ``{n}`` and ``{id}``;
- if a node has many low-frequency children, they are treated as values of a path parameter and become ``*``;
- siblings whose bad-page rates do not differ significantly are merged into ``{usual}``, ``{worse}`` or ``{better}``,
  relative to their parent's rate. The subtrees of merged nodes pool their labels at deeper levels.

The tree is stored as a table with one row per distinct normalised path (``shape``), and each level takes a few
aggregations and joins. A host's data is never collected into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import unpack_row, pack_row
from tillhouse.llm.expressions import url_host, url_path
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"

_COUNT_COLUMNS = ("urls", "labelled", "bad")
_NODE_KEYS = ["host", "parent"]


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring the path tree.

    Segments with fewer than ``min_urls`` URLs become a wildcard if a node has at least ``min_values`` of them. A branch
    is compared with its siblings once it has ``min_labels`` labels, and differs significantly if its absolute z-score
    exceeds ``max_z``. Everything after ``max_depth`` segments is treated as one extra branch, which bounds the number
    of passes for very long paths. A template's bad-page rate is smoothed towards its host's rate, and the host's
    towards the global rate, with a prior weight of ``smoothing`` labels. Templates at or above ``block_at`` are blocked.
    """

    min_urls: int = 4
    min_values: int = 5
    min_labels: int = 5
    max_z: float = 2.58
    max_depth: int = 6
    smoothing: float = 5.0
    block_at: float = 0.6


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify the ``url`` of every row in ``pages``. ``is_bad`` is the label, and is null for unlabelled rows.

    Adds ``host``, ``path``, ``rule`` (the longest matching rule, with ties broken by rule order), ``verdict`` (from
    that rule, falling back to the template), and ``template`` with its smoothed ``bad_share``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are each counted. If there are no
    labels, all URLs are allowed unless blocked by a rule.
    """
    urls = pages.select(
        pack_row(),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        is_bad.alias("is_bad"),
    )
    urls = urls.withColumn("shape", _normalise_path(F.col("path")))
    scored_urls = lookup_join(
        urls, learn_templates(urls, settings), ["host", "shape"]
    ).withColumn("fit", _longest_matching_rule(rules))
    template_verdict = F.when(F.col("bad_share") >= settings.block_at, BLOCK).otherwise(
        ALLOW
    )
    return unpack_row(
        scored_urls,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("fit.rule"),
        verdict=F.coalesce("fit.verdict", template_verdict),
        template=F.col("template"),
        bad_share=F.col("bad_share"),
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and its ``bad_share`` for each distinct ``host`` and ``shape``."""
    count_aggs = (
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    # The first segment is the empty string before the leading slash; the last holds the unsplit remainder.
    segments = F.split("shape", "/", settings.max_depth + 2)
    shapes = materialize(
        urls.groupBy("host", "shape").agg(*count_aggs).withColumn("segments", segments)
    )
    depth, global_bad_share = shapes.selectExpr(
        "max(size(segments))", "sum(bad) / (sum(labelled) + 1)"
    ).first()
    for level in range(1, depth or 0):
        prev_shapes = shapes
        shapes = _generalise_segment(shapes, level, settings)
        release(prev_shapes)

    def smooth_bad_share(prior: Column) -> Column:
        return (F.col("bad") + settings.smoothing * prior) / (
            F.col("labelled") + settings.smoothing
        )

    shapes = shapes.withColumn("template", F.array_join("segments", "/"))
    # Cap the prior so that a host with no labels is never blocked, however high the global bad-page rate is.
    global_prior = F.lit(min(global_bad_share or 0.0, settings.block_at / 2))
    hosts = _sum_counts(shapes, "host").select(
        "host", smooth_bad_share(global_prior).alias("host_share")
    )
    templates = lookup_join(_sum_counts(shapes, "host", "template"), hosts, "host")
    templates = templates.select(
        "host", "template", smooth_bad_share(F.col("host_share")).alias("bad_share")
    )
    return materialize(
        lookup_join(
            shapes.select("host", "shape", "template"), templates, ["host", "template"]
        )
    )


def _normalise_path(path: Column) -> Column:
    path = F.regexp_replace(
        path,
        r"(?<![\w-])(?=[a-fA-F-]*+\d)(?=[\d-]*+[a-fA-F])[\da-fA-F-]{12,}+(?!\w)",
        "{id}",
    )
    return F.regexp_replace(path, r"\d+", "{n}")


def _generalise_segment(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Replace each shape's segment at ``level`` with a wildcard, where one applies."""
    shapes = shapes.withColumns(
        {"parent": F.slice("segments", 1, level), "segment": F.get("segments", level)}
    )
    branches = _sum_counts(shapes.filter("segment IS NOT NULL"), *_NODE_KEYS, "segment")
    is_rare = F.col("urls") < settings.min_urls
    has_enough_labels = F.col("labelled") >= settings.min_labels

    node_stats = branches.groupBy(*_NODE_KEYS).agg(
        F.count_if(is_rare).alias("rare_values"), _pooled_share().alias("node_share")
    )
    z_score = _z_score(F.col("node_share"))
    category = (
        F.when(z_score > settings.max_z, "{worse}")
        .when(z_score < -settings.max_z, "{better}")
        .otherwise("{usual}")
    )
    branches = materialize(
        lookup_join(branches, node_stats, _NODE_KEYS).withColumn(
            "side", F.when(has_enough_labels, category)
        )
    )

    category_stats = branches.groupBy(*_NODE_KEYS, "side").agg(
        F.count("*").alias("members"), _pooled_share().alias("side_share")
    )
    is_mergeable = (F.col("members") > 1) & (
        F.abs(_z_score(F.col("side_share"))) <= settings.max_z
    )
    wildcard = F.when(
        is_rare & (F.col("rare_values") >= settings.min_values), "*"
    ).when(is_mergeable, F.col("side"))
    wildcard_lookup = (
        lookup_join(branches, category_stats, [*_NODE_KEYS, "side"])
        .select(*_NODE_KEYS, "segment", wildcard.alias("wildcard"))
        .dropna()
    )

    segments = F.transform(
        "segments",
        lambda segment, index: F.coalesce(
            F.when(index == level, F.col("wildcard")), segment
        ),
    )
    joined = lookup_join(shapes, wildcard_lookup, [*_NODE_KEYS, "segment"])
    generalised = materialize(
        joined.select("host", "shape", *_COUNT_COLUMNS, segments.alias("segments"))
    )
    release(branches)
    return generalised


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _pooled_share() -> Column:
    return (F.sum("bad") + 0.5) / (F.sum("labelled") + 1)


def _z_score(expected_share: Column) -> Column:
    """Return the binomial z-score of a branch's bad-page count, given ``expected_share``."""
    num_labelled = F.col("labelled")
    return F.try_divide(
        F.col("bad") - num_labelled * expected_share,
        F.sqrt(num_labelled * expected_share * (1 - expected_share)),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching rule's text and verdict, or null if no rule matches."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
