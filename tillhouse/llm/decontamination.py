"""Finding benchmark passages in training documents by spaced seeds. Built-in expressions only.

A *mask* such as ``1110010111`` hashes the tokens under its ones and ignores those under its zeros, so a changed word
spoils only some of the hashes around it. The masks are chosen so that every overlap of the wanted kind leaves at least
one hash intact (Kucherov, Noé and Roytberg, 2005). Equal hashes are joined, and the tokens around each hit are
compared.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    unpack_row,
    join_results,
)
from tillhouse.llm.expressions import indices, extract_terms
from tillhouse.operators.joins import (
    lookup_join,
    semi_join,
    repartition_for_parallelism,
    union_all,
)
from tillhouse.storage.scratch import materialize

MAX_BROADCAST_SEEDS = 4_000_000
"""About this many benchmark hashes, of eight bytes each, are broadcast at a time."""

CROWDED_SEED = 500
"""A seed that items have in more different surroundings is verified by hashing. The result is the same."""


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as a leak: ``window`` consecutive tokens of an item, of which up to ``substitutions`` were replaced.

    An item shorter than the window must occur whole: from ``min_inexact_tokens`` on, one of its tokens may be replaced,
    and below that none. One of fewer than ``min_tokens`` cannot be told from chance and matches nothing. Masks that
    could miss such an overlap are refused.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    min_inexact_tokens: int = 11

    def __post_init__(self) -> None:
        if not 0 < self.min_tokens <= self.window <= 32:
            raise ValueError(
                "min_tokens and window must be in this order and between 1 and 32"
            )
        if not all(
            self._is_hit(length, at)
            for length in self.allowed
            for at in self.changes(length)
        ):
            raise ValueError("these masks would miss some overlaps")

    @property
    def allowed(self) -> dict[int, int]:
        """For each length that an overlap can have, how many of its tokens may be replaced."""
        short = range(self.min_tokens, self.window)
        one = min(1, self.substitutions)
        return {n: one if n >= self.min_inexact_tokens else 0 for n in short} | {
            self.window: self.substitutions
        }

    def changes(self, length: int) -> list[tuple[int, ...]]:
        """Every choice of as many places as may be replaced in an overlap of this length."""
        return list(combinations(range(length), self.allowed[length]))

    @property
    def reach(self) -> int:
        """How far before a hit its window can start."""
        return self.window - min(map(len, self.masks))

    def _is_hit(self, length: int, replaced: tuple[int, ...]) -> bool:
        return any(
            all(start + offset not in replaced for offset in _mask_offsets(mask))
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Every row of ``docs``, with whether its ``text`` overlaps an item of ``benchmark`` (``item_id``, ``text``).

    It adds ``contaminated``; ``n_overlap_tokens``, the document's tokens inside an overlap; and ``first_item_id``, the
    smallest id among the items found. Tokens are runs of letters and digits in lower case.

    A null or empty text, on either side, overlaps nothing. An item with a null id is still found. Every document row
    is judged by its own text, whatever its id; repeated items count once.
    """
    rows = join_results(
        docs, _find_contaminated_docs(docs, benchmark, overlap, broadcast_seeds)
    )
    return unpack_row(
        rows,
        contaminated=F.col("tokens").isNotNull(),
        n_overlap_tokens=F.coalesce("tokens", F.lit(0)).cast("long"),
        first_item_id=F.col("item_id"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """The rows that ``flag_contamination`` finds clean, with their columns unchanged."""
    return unpack_row(
        join_results(
            docs,
            _find_contaminated_docs(docs, benchmark, overlap, broadcast_seeds),
            "left_anti",
        )
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig, broadcast_seeds: int
) -> DataFrame:
    """The key of each contaminated document, the ``tokens`` that overlap, and the smallest ``item_id``."""
    items = _generate_seeds(benchmark.select("item_id", "text"), overlap)
    window = F.least("length", F.lit(overlap.window)).alias("window")
    items = materialize(
        items.filter(F.col("length") >= overlap.min_tokens)
        .groupBy("seed", window, _seed_context(overlap).alias("around"))
        .agg(F.min("item_id").alias("item_id"))
    )
    hits = _find_seed_hits(
        _generate_seeds(select_with_key(docs, "text"), overlap),
        items.select("seed").distinct(),
        overlap,
        broadcast_seeds,
    )
    windows = _verify_hits(hits, items, overlap)

    covered = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span.start, span.end),
    )
    tokens = F.size(F.array_distinct(F.flatten(covered)))
    return materialize(
        windows.groupBy(*DOCUMENT_KEY).agg(
            tokens.alias("tokens"), F.min("item_id").alias("item_id")
        )
    )


def _generate_seeds(texts: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """One row per ``position`` and mask, with its hash as ``seed``.

    The rows refer to the text's padded array of token ``hashes``. That costs nothing within a stage, but they must be
    thinned out and the array dropped before any shuffle.
    """
    before, after = (
        F.array_repeat(F.lit(0).cast("long"), count)
        for count in (overlap.reach, overlap.window)
    )
    padded = F.concat(
        before, F.transform(extract_terms("text"), lambda term: F.xxhash64(term)), after
    )
    hashes = F.col("hashes")
    at = F.col("position") + overlap.reach
    seeds = [
        F.xxhash64(F.lit(n), *(hashes[at + one] for one in _mask_offsets(mask)))
        for n, mask in enumerate(overlap.masks)
    ]
    return (
        # A generator keeps later filters from being pushed below it, where they would tokenise the text again.
        texts.withColumn("hashes", F.explode(F.array(padded)))
        .drop("text")
        .withColumn("length", F.size(hashes) - overlap.reach - overlap.window)
        .withColumn(
            "position",
            F.explode(indices(F.col("length") - overlap.window + overlap.reach + 1)),
        )
        .withColumn("seed", F.explode(F.array(*seeds)))
    )


def _seed_context(overlap: OverlapConfig) -> Column:
    """The ``tokens`` that a window over a seed can cover, and how many exist ``before`` it and from it ``onwards``."""
    position = F.col("position")
    return F.struct(
        F.slice("hashes", position + 1, overlap.reach + overlap.window).alias("tokens"),
        F.least(position, F.lit(overlap.reach)).alias("before"),
        F.least(F.col("length") - position, F.lit(overlap.window)).alias("onwards"),
    )


def _find_seed_hits(
    seeds: DataFrame, wanted: DataFrame, overlap: OverlapConfig, broadcast_seeds: int
) -> DataFrame:
    """The documents' seeds that a benchmark item has too.

    There are three seeds to a token, far too many to shuffle. A benchmark too large to broadcast is therefore cut
    into blocks by hash, and the documents are read once for each.
    """
    blocks = wanted.count() // broadcast_seeds + 1
    return union_all(
        materialize(
            seeds.join(
                F.broadcast(wanted.filter(F.pmod("seed", F.lit(blocks)) == block)),
                "seed",
                "left_semi",
            ).select(
                *DOCUMENT_KEY,
                "seed",
                "position",
                _seed_context(overlap).alias("around"),
            )
        )
        for block in range(blocks)
    )


def _verify_hits(
    hits: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """The windows around the hits that differ from an item in few enough tokens, as ``start`` and ``end``.

    A hit is compared with each of its seed's surroundings in the benchmark. But a phrase that opens thousands of items
    may stand in a third of the documents too. For such a seed, both sides instead hash their windows with every choice
    of tokens left out, and equal hashes are joined, which costs the same for each hit however many items there are.
    """
    crowded = materialize(
        items.groupBy("seed")
        .count()
        .filter(F.col("count") > CROWDED_SEED)
        .select("seed")
    )
    few = lookup_join(items, crowded, "seed", "left_anti").withColumnRenamed(
        "around", "in_item"
    )
    found = [_compare_windows(lookup_join(hits, few, "seed", "inner"), overlap)]
    if not crowded.isEmpty():
        many = semi_join(items, crowded)
        variants = (
            _hash_masked_variants(many, overlap)
            .groupBy("variant")
            .agg(F.min("item_id").alias("item_id"))
        )
        asking = lookup_join(
            hits, many.select("seed", "window").distinct(), "seed", "inner"
        )
        found.append(
            lookup_join(
                _hash_masked_variants(asking, overlap), variants, "variant", "inner"
            )
        )
    return union_all(found).selectExpr(
        *DOCUMENT_KEY,
        "item_id",
        "position - back AS start",
        "start + window - 1 AS end",
    )


def _compare_windows(pairs: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """The windows in which the tokens ``around`` a hit are close enough to those ``in_item``."""
    differences = " | ".join(
        f"if(around.tokens[{place}] = in_item.tokens[{place}], 0L, {1 << place}L)"
        for place in range(overlap.reach + overlap.window)
    )
    in_window = (
        f"shiftright(differences, {overlap.reach} - back) & (shiftleft(1L, window) - 1)"
    )
    return (
        _explode_windows(pairs.withColumn("differences", F.expr(differences)))
        .filter("back <= in_item.before AND window - back <= in_item.onwards")
        .filter(
            F.expr(f"bit_count({in_window})")
            <= _lookup_by_window_length(overlap.allowed)
        )
    )


def _hash_masked_variants(seeds: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """One hash for each window over a seed and each way of blanking as many of its tokens as may differ."""
    blanks = _lookup_by_window_length(
        {
            n: [sum(1 << place for place in at) for at in overlap.changes(n)]
            for n in overlap.allowed
        }
    )
    tokens = ", ".join(
        f"if({place} < window AND blanks & {1 << place}L = 0, around.tokens[{overlap.reach + place} - back], 0L)"
        for place in range(overlap.window)
    )
    windows = _explode_windows(repartition_for_parallelism(seeds)).withColumn(
        "blanks", F.explode(blanks)
    )
    return windows.withColumn("variant", F.expr(f"xxhash64(window, {tokens})")).drop(
        "around", "blanks", "seed"
    )


def _lookup_by_window_length(values: dict) -> Column:
    """The value for the length of a row's ``window``."""
    return F.coalesce(
        *(
            F.when(F.col("window") == length, F.lit(value))
            for length, value in values.items()
        )
    )


def _explode_windows(seeds: DataFrame) -> DataFrame:
    """A row for each distance ``back`` from the seed at which a whole window of its text starts."""
    starts = seeds.withColumn("back", F.expr("explode(sequence(0, around.before))"))
    return starts.filter("window - back <= around.onwards")
