"""Entity resolution: match accounts that place orders with nearly the same name and shipping address.

Matching ignores case, accents, punctuation and word order. In addition, names may differ by one typo and addresses by
one word, as long as that word is not a number. Candidates are found by blocking on deletion variants: each name or
address is expanded to all variants with one character or word removed, so near matches share a blocking key. Accounts
with an identical name and address are linked to the lowest client ID among them, which represents the group. Only
distinct profiles that share a blocking key are compared.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.orders import resolve_session_clients
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join, salted_join, semi_join
from tillhouse.operators.picking import first_per_key
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import materialize

MIN_SCORE = 0.8

_PROFILE = "struct(client_id, name, address)"

_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}

# An address hash is the XOR of its word hashes, so XORing a word's hash again removes that word.
_ADDRESS_HASH = "aggregate(address_words, 0L, (hash, word) -> hash ^ xxhash64(word))"
_ADDRESS_VARIANT_HASHES = """array_append(
    transform(filter(address_words, word -> size(address_words) > 2 AND word NOT RLIKE '[0-9]'),
              word -> address_hash ^ xxhash64(word)),
    address_hash)"""


def _deletion_variant_hashes(column: str) -> str:
    """Build a SQL expression that hashes a string and each of its single-character deletion variants."""
    variant_hash_lambda = f"i -> xxhash64(left({column}, i) || substr({column}, i + 2))"
    return f"array_distinct(transform(sequence(0, length({column})), {variant_hash_lambda}))"


def normalised_words(column: str) -> Column:
    """Tokenise a string column into distinct lowercase words without accents, preserving their order."""
    normalised = F.translate(
        F.lower(column),
        "".join(_UNACCENTED_LETTERS) + "'’",
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return F.array_distinct(
        F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def build_client_profiles(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each account's distinct names and addresses, attributing orders to their session's lowest client ID."""
    normalised_orders = orders.select(
        "session_id",
        F.array_join(F.sort_array(normalised_words("client_name")), " ").alias("name"),
        F.array_join(normalised_words("shipping_address"), " ").alias("address"),
    )
    profiles = (
        lookup_join(
            normalised_orders, resolve_session_clients(sessions), "session_id", "inner"
        )
        .drop("session_id")
        .distinct()
    )
    return profiles.filter("name <> '' AND address <> ''")


def find_candidate_pairs(distinct_profiles: DataFrame) -> DataFrame:
    """Pair each distinct profile with every ``other`` profile that shares a blocking key and has a lower client ID.

    Name variants are generated only for shared address blocks. A pair that shares several keys may be duplicated.

    All pairs in a block are generated regardless of its size, using a salted join to distribute the work. The score can
    allow as many edits as the differing word has characters, so a finer blocking key on that word would miss matches.
    """
    address_variants = materialize(
        distinct_profiles.selectExpr(
            "*",
            "split(address, ' ') AS address_words",
            f"{_ADDRESS_HASH} AS address_hash",
        ).selectExpr(
            *distinct_profiles.columns, f"explode({_ADDRESS_VARIANT_HASHES}) AS place"
        )
    )
    blocking_keys = ["place", "spelling"]
    name_variants = _filter_shared_blocks(address_variants, "place").selectExpr(
        "*", f"explode({_deletion_variant_hashes('name')}) AS spelling"
    )
    # Identical names already match on the full name, so a deletion variant is needed only if it links different names.
    is_needed = "min(client_id) < max(client_id) AND (min(name) < max(name) OR spelling = xxhash64(min(name)))"
    blocks = name_variants.groupBy(*blocking_keys).agg(
        F.expr(is_needed).alias("is_needed")
    )
    name_variants = materialize(
        semi_join(name_variants, blocks.filter("is_needed").select(*blocking_keys))
    )

    pairs = salted_join(
        name_variants,
        name_variants.selectExpr(*blocking_keys, f"{_PROFILE} AS other"),
        blocking_keys,
    )
    return pairs.filter("client_id > other.client_id").select(
        *distinct_profiles.columns, "other"
    )


def _filter_shared_blocks(df: DataFrame, *keys: str) -> DataFrame:
    blocks = df.groupBy(*keys).agg(
        F.expr("min(client_id) < max(client_id) AS is_shared")
    )
    return semi_join(df, blocks.filter("is_shared").select(*keys))


def find_fuzzy_matches(profiles: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return the highest-scoring match for each pair of accounts, given the output of ``build_client_profiles``."""
    profiles = materialize(profiles)
    distinct_profiles = materialize(
        profiles.groupBy("name", "address").agg(F.min("client_id").alias("client_id"))
    )
    exact_matches = lookup_join(
        profiles,
        distinct_profiles.selectExpr("name", "address", f"{_PROFILE} AS other"),
        ["name", "address"],
    )
    candidates = exact_matches.filter("client_id > other.client_id").unionByName(
        find_candidate_pairs(distinct_profiles)
    )

    def build_similarity_expr(column: str) -> str:
        edit_distance = (
            f"if({column} = other.{column}, 0, levenshtein({column}, other.{column}))"
        )
        return (
            f"1 - {edit_distance} / greatest(length({column}), length(other.{column}))"
        )

    scored = candidates.selectExpr(
        "client_id",
        "other.client_id AS matched_client_id",
        "name",
        "other.name AS matched_name",
        "address",
        "other.address AS matched_address",
        f"{build_similarity_expr('name')} AS name_similarity",
        f"{build_similarity_expr('address')} AS address_similarity",
        "(name_similarity + address_similarity) / 2 AS score",
    )
    order_by = [F.desc("score"), "name", "matched_name", "address", "matched_address"]
    return first_per_key(
        scored.filter(f"score >= {min_score}"),
        ["client_id", "matched_client_id"],
        order_by,
    )


def client_fuzzy_match(
    spark: SparkSession, source_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Find accounts that likely belong to the same person, based on the names and addresses on their orders.

    Returns one row per account and matching account with a lower ID, with the compared strings and their Levenshtein
    similarity. ``person_id`` is the lowest client ID in the connected component of matches.
    """
    shop = load_shop(spark, source_dir)
    pairs = materialize(
        find_fuzzy_matches(build_client_profiles(shop.sessions, shop.orders), min_score)
    )
    components = connected_components(
        pairs.selectExpr("client_id AS a", "matched_client_id AS b")
    )
    person_ids = components.selectExpr("node AS client_id", "component AS person_id")
    return lookup_join(pairs, person_ids, "client_id").select(
        "person_id", *pairs.columns
    )
