"""Test graph and matching jobs. All names, addresses and phone numbers are synthetic."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import duckdb
import pytest

from tests.support import (
    reference_connected_components,
    connect_duckdb,
    write_raw_tables,
    tuples,
    reference_pagerank,
)
from tillhouse.mining.baskets import items_bought_together
from tillhouse.mining.browse_rank import item_browse_rank
from tillhouse.mining.departments import item_departments
from tillhouse.mining.identities import client_identity_groups
from tillhouse.mining.lookalikes import client_fuzzy_match


def test_browse_rank_matches_reference_pagerank(spark, any_shop):
    query = "SELECT session_id, item_view_at, item_name FROM web_item_views"
    views = sorted(
        view
        for view in connect_duckdb(any_shop).sql(query).fetchall()
        if None not in view
    )
    transitions = Counter(
        (a[2], b[2]) for a, b in pairwise(views) if a[0] == b[0] and a[2] != b[2]
    )
    in_counts, out_counts = (
        Counter(edge[endpoint] for edge in transitions.elements())
        for endpoint in (1, 0)
    )
    expected_ranks = reference_pagerank(
        sorted({view[2] for view in views}), transitions
    )

    actual = tuples(item_browse_rank(spark, any_shop))
    assert [row[:3] for row in actual] == [
        (item, in_counts[item], out_counts[item]) for item in expected_ranks
    ]
    assert [row[3] for row in actual] == pytest.approx(
        list(expected_ranks.values()), rel=1e-3
    )
    assert sum(row[3] for row in actual) == pytest.approx(1 if actual else 0)


def test_departments_are_recovered_despite_noise_and_hub_item(spark, tmp_path):
    rng = random.Random(7)
    categories = "abcdef"

    def sample_item(category):
        draw = rng.random()
        return (
            "hub"
            if draw < 0.25
            else f"{rng.choice(categories) if draw < 0.3 else category}{rng.randrange(6)}"
        )

    views = [
        {
            "session_id": session,
            "item_view_at": datetime(2024, 1, 1, 0, minute),
            "item_name": sample_item(categories[session % 6]),
        }
        for session in range(600)
        for minute in range(8)
    ]
    views.append({"session_id": -1, "item_view_at": "2024-01-01", "item_name": "loner"})
    actual = dict(
        tuples(
            item_departments(spark, write_raw_tables(tmp_path, web_item_views=views)),
            "item_name",
            "department",
        )
    )
    assert actual.pop("loner") == "loner" and actual.pop("hub") == "hub"
    assert all(item[0] == department[0] for item, department in actual.items())
    assert len(set(actual.values())) == len(categories)


def test_every_viewed_item_is_in_one_department(spark, any_shop):
    query = """SELECT item_name, count(*) FROM web_item_views
               WHERE session_id IS NOT NULL AND item_view_at IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL"""
    actual = tuples(item_departments(spark, any_shop))
    assert [row[:2] for row in actual] == sorted(
        connect_duckdb(any_shop).sql(query).fetchall()
    )
    assert {row[2:] for row in actual} == set(Counter(row[2] for row in actual).items())


def test_identity_groups_match_reference_connected_components(spark, any_shop):
    query = """SELECT client_id, session_id, phone, payment_info
               FROM web_sessions LEFT JOIN web_orders USING (session_id) WHERE client_id IS NOT NULL"""
    clients_by_identifier = defaultdict(set)
    for client, session, phone, payment in (
        connect_duckdb(any_shop).sql(query).fetchall()
    ):
        digits = re.sub("[^0-9]", "", phone or "")
        identifiers = [
            client,
            session,
            digits if len(digits) >= 7 and int(digits) else None,
            (payment or "").strip(" ") or None,
        ]
        for identifier in enumerate(identifiers):
            if identifier[1] is not None:
                clients_by_identifier[identifier].add(client)
    groups = reference_connected_components(
        (min(clients), client)
        for clients in clients_by_identifier.values()
        for client in clients
    )
    group_sizes = Counter(groups.values())
    expected = sorted(
        (client, group, group_sizes[group]) for client, group in groups.items()
    )
    assert tuples(client_identity_groups(spark, any_shop)) == expected


def write_order_sources(source_dir, orders):
    """Write one session and one order for each (client ID, order fields) pair."""
    return write_raw_tables(
        source_dir,
        web_sessions=[
            {"session_id": i, "client_id": client}
            for i, (client, _) in enumerate(orders)
        ],
        web_orders=[
            {"order_id": i, "session_id": i, **fields}
            for i, (_, fields) in enumerate(orders)
        ],
    )


def test_placeholder_values_and_anonymous_orders_do_not_link_clients(spark, tmp_path):
    orders = [
        ("a", {"phone": "555-0100"}),
        ("b", {"phone": "(555) 0100", "payment_info": " token-1"}),
        ("c", {"phone": "000-000-0000", "payment_info": "token-1"}),
        ("d", {"phone": "000-000-0000", "payment_info": "TOKEN-1"}),
        ("e", {"payment_info": "5550100"}),
        (None, {"phone": "555-0100", "payment_info": "TOKEN-1"}),
    ]
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert (
        tuples(client_identity_groups(spark, write_order_sources(tmp_path, orders)))
        == expected
    )


def test_fuzzy_match_tolerates_typos_but_rejects_different_names_or_addresses(
    spark, tmp_path
):
    client_details = {
        "a": ("Marta Lindqvist", "12 Harbour Road, Easton"),
        "b": ("LINDQVIST,  Márta", "12 harbour road\nEaston"),
        "c": ("Marta Lindquist", "12 Harbour Rd, Easton"),
        "d": ("Marta Lindqivst", "12 Harbor Road, Easton"),
        "flatmate": ("Oskar Lindqvist", "12 Harbour Road, Easton"),
        "neighbour": ("Marta Lindqvist", "13 Harbour Road, Easton"),
        "namesake": ("Marta Lindqvist", "12 Mill Lane, Easton"),
        "p": ("和田 花子", "5 桜町"),
        "q": ("花子 和田", "5 桜町"),
        "x": (None, "1 Elm Way"),
        "y": ("--", "1 Elm Way"),
        "z": ("?", "1 Elm Way"),
    }
    orders = [
        (client, {"client_name": name, "shipping_address": address})
        for client, (name, address) in client_details.items()
    ]
    matches = tuples(
        client_fuzzy_match(spark, write_order_sources(tmp_path, orders)),
        "client_id",
        "person_id",
        "score",
    )
    assert {client: person for client, person, _ in matches} == {
        "b": "a",
        "c": "a",
        "d": "a",
        "q": "p",
    }
    assert matches[0] == ("b", "a", 1.0) and all(
        0.8 <= score <= 1 for *_, score in matches
    )


def test_match_is_unaffected_by_lower_client_id_in_same_block(spark, tmp_path):
    roads = {"a": "Northumberland", "b": "Maple", "c": "Mapel", "d": "Mapel"}
    orders = [
        (client, {"client_name": "Ann Lee", "shipping_address": f"12 {road} Road"})
        for client, road in roads.items()
    ]
    matches_df = client_fuzzy_match(spark, write_order_sources(tmp_path, orders))
    assert tuples(matches_df, "client_id", "matched_client_id", "person_id") == [
        ("c", "b", "b"),
        ("d", "c", "b"),
    ]


def brute_force_account_matches(orders):
    """Return all matching account pairs, assuming identical names and addresses that differ in the same word."""
    addresses = [
        " ".join(re.findall(r"\w+", fields["shipping_address"].lower()))
        for _, fields in orders
    ]
    query = """WITH typed AS (SELECT unnest(?) AS client, unnest(?) AS address)
               SELECT a.client, b.client FROM typed a JOIN typed b ON a.client > b.client
               WHERE 5 * levenshtein(a.address, b.address) <= 2 * greatest(length(a.address), length(b.address))
               ORDER BY ALL"""
    return duckdb.execute(
        query, [[client for client, _ in orders], addresses]
    ).fetchall()


@pytest.mark.parametrize("crowd", [0, 250])
def test_same_pairs_match_regardless_of_block_size(spark, tmp_path, crowd):
    rng = random.Random(1)
    roads = {
        f"x{i:03}": "".join(rng.choices("cfgjkqsvwxyz", k=30)) for i in range(crowd)
    }
    roads |= {"a": "Northumberland", "b": "Nortumberlnd"}
    orders = [
        (client, {"client_name": "Ann Lee", "shipping_address": f"12 {road} Road"})
        for client, road in roads.items()
    ]
    matches = tuples(
        client_fuzzy_match(spark, write_order_sources(tmp_path, orders)),
        "client_id",
        "matched_client_id",
        "person_id",
    )
    assert ("b", "a", "a") in matches
    assert [row[:2] for row in matches] == brute_force_account_matches(orders)


def test_large_block_of_distinct_streets_returns_all_pairs_meeting_threshold(
    spark, tmp_path
):
    rng = random.Random(1)
    roads = {
        f"{i:04}": "".join(rng.choices("bcdfghjklmnpqrstvw", k=12)) for i in range(3000)
    }
    roads |= {"a": "Maple", "b": "Mapel", "c": ""}
    addresses = {client: f"12 {road} Long Road" for client, road in roads.items()}
    orders = [
        (client, {"client_name": "Ann Lee", "shipping_address": address})
        for client, address in addresses.items()
    ]
    matches_df = client_fuzzy_match(spark, write_order_sources(tmp_path, orders))
    pairs = tuples(matches_df, "client_id", "matched_client_id")
    assert [pair for pair in pairs if pair[1].isalpha()] == [
        ("b", "a"),
        ("c", "a"),
        ("c", "b"),
    ]
    assert pairs == brute_force_account_matches(orders)


def test_abbreviations_match_within_large_block(spark, tmp_path):
    rng = random.Random(1)
    suffixes = {
        f"{i:04}": "".join(rng.choices("bcdfghjklmnpqrstvw", k=12)) for i in range(300)
    }
    suffixes |= dict(
        zip("abcdef", ["Road", "Rd.", "Ave", "Avenue", "Boulevard", "Blvd"])
    )
    orders = [
        (client, {"client_name": "Ann Lee", "shipping_address": f"12 Maple {suffix}"})
        for client, suffix in suffixes.items()
    ]
    matches_df = client_fuzzy_match(spark, write_order_sources(tmp_path, orders))
    pairs = tuples(matches_df, "client_id", "matched_client_id")
    assert {("b", "a"), ("d", "c"), ("f", "e")} <= set(pairs)
    assert pairs == brute_force_account_matches(orders)


def test_large_block_of_identical_accounts_returns_one_match_per_duplicate(
    spark, tmp_path
):
    orders = [
        (f"{i:04}", {"client_name": "Test Buyer", "shipping_address": "1 Test Street"})
        for i in range(3000)
    ]
    assert (
        tuples(
            client_fuzzy_match(spark, write_order_sources(tmp_path, orders)),
            "matched_client_id",
        )
        == [("0000",)] * 2999
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark, tmp_path):
    """Enumerating all item pairs in the first two baskets would produce 2.5 billion rows."""
    num_items = 50_000
    baskets = [
        range(num_items),
        range(num_items),
        range(70),
        [100, 101],
        *[[item] for item in range(num_items)],
    ]
    views = [
        {"session_id": session, "item_name": f"{item:05}", "add_to_cart_quantity": 1}
        for session, basket in enumerate(baskets)
        for item in basket
    ]
    source_dir = write_raw_tables(
        tmp_path,
        web_item_views=views,
        web_orders=[{"session_id": i} for i in range(len(baskets))],
    )
    expected = [
        (f"{a:05}", f"{b:05}", 3) for a in range(70) for b in range(a + 1, 70)
    ] + [("00100", "00101", 3)]
    assert (
        tuples(items_bought_together(spark, source_dir), "item_a", "item_b", "together")
        == expected
    )
