"""Near-duplicate document clustering using SimHash (Charikar, 2002).

Text is scanned once, after which only fingerprints are shuffled. Identical fingerprints are deduplicated before
comparison, so a million copies of a page cost the same as one.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.anchor_points import find_hamming_edges
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    unpack_row,
    join_results,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed integer), ``component_id`` and ``component_size`` for every row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``. Each connected
    component is identified by its smallest document ID, and its size is its row count.

    Null, empty and blank texts have fingerprint zero, so they share a component. Duplicate rows are all returned.
    ``component_id`` is null only if every ID in the component is null. Other input columns are ignored.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    return lookup_join(fingerprints, clusters, "fingerprint", "inner").selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "rows AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest ID is kept (nulls last). Ties are broken by the smallest text hash, then arbitrarily
    among rows with the same ID and text.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    representative_keys = (
        clusters.filter("fingerprint = component")
        .select("first.*")
        .select(*DOCUMENT_KEY)
    )
    representatives = join_results(docs, representative_keys, "left_semi")
    has_duplicate_rows = (
        not fingerprints.groupBy(*DOCUMENT_KEY).count().filter("count > 1").isEmpty()
    )
    return unpack_row(
        representatives.dropDuplicates(list(DOCUMENT_KEY))
        if has_duplicate_rows
        else representatives
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. The words of a shingle are joined with spaces,
    and shingles are weighted by frequency. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_fingerprint(value.as_py() or b"", shingle_words) for value in texts],
                pa.int64(),
            )

    return simhash_udf(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and a lookup table from each distinct fingerprint to its ``component``.

    The lookup table includes the component's smallest document key (``first``) and row count (``rows``).
    """
    fingerprints = materialize(
        select_with_key(
            docs, simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    nulls_last_key = F.struct(F.isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first"), F.count("*").alias("rows")
        )
    )

    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    assignments = lookup_join(
        distinct_fingerprints,
        components.selectExpr("node AS fingerprint", "component"),
        "fingerprint",
    )
    assignments = materialize(
        assignments.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_stats = assignments.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    return fingerprints, lookup_join(
        assignments.select("fingerprint", "component"),
        component_stats,
        "component",
        "inner",
    )
