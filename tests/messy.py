"""A small shop dataset where nearly every row is an edge case. All names, phones, tokens and bad values are synthetic.

Values are sampled from small pools to produce duplicate keys, tied or boundary timestamps, and orphaned foreign keys.
The data is skewed: one session, one client, one item and one employee each account for about a third of their tables.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillhouse.sources.declared import SYNCED_AT_COLUMN

SESSION_IDS = [-5, *range(1, 40), 100, 4_000_000_000_001]
ORDER_IDS = [-1, *range(1, 130), 1000]
CLIENT_IDS = ["", " 7", "7", "10", "9", "é", "😀", "Ａ", *map(str, range(20, 40))]
ITEM_NAMES = [
    "lamp",
    "Lamp",
    " lamp",
    "",
    'rug "6x9", wool',
    "和風",
    "😀",
    "Ａ",
    "x" * 1200,
    *"abcdefghijkl",
]

# The second timestamp falls in the daylight saving time gap in New York.
BASE_TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 59),
    datetime(2024, 3, 10, 2, 29, 30),
    datetime(2024, 10, 31, 23, 30),
    datetime(2024, 11, 15, 12),
    datetime(2024, 11, 30, 23),
    datetime(2025, 2, 28, 23, 59, 30),
    datetime(2025, 3, 31, 23, 30),
    datetime(2025, 5, 31, 23),
    datetime(2025, 6, 2, 23, 55),
    datetime(2025, 6, 30, 23),
]
OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    1,
    30,
    59.999999,
    60,
    61,
    299,
    300,
    600,
    1800,
    1860,
    1861.000001,
    3600,
    3661,
    86400,
    86401,
]
SYNC_TIMESTAMPS = [
    datetime(2024, 2, 1, 23, 59),
    datetime(2024, 3, 10, 2, 30, 0, 123456),
    datetime(2024, 3, 11, 2, 30, 0, 123456),
    datetime(2024, 11, 30, 23, 59, 59, 999999),
    datetime(2024, 12, 1),
    datetime(2024, 12, 2),
    datetime(2024, 12, 5),
    datetime(2025, 1, 1),
    datetime(2025, 6, 1),
    datetime(2025, 6, 29),
]
BAD_DATES = [
    "",
    " ",
    "2024",
    "2024-1-5",
    "2023-02-30",
    "0000-01-01",
    "15.03.2021",
    "2024-05-01\n",
    "\t2024-05-01",
]
BAD_TIMES = [
    "2024-05-01 24:00:00",
    "2024-05-01 10:00",
    "2024-05-01 10:00:00Z",
    "2024-05-01 10:00:00.1234567",
]


def generate_messy_tables(
    seed: int, load_errors: bool = False
) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(pool, hot_key=None):
        roll = rng.random()
        return (
            None
            if roll < 0.08
            else hot_key if hot_key is not None and roll < 0.4 else rng.choice(pool)
        )

    def include_if_load_errors(values):
        return values if load_errors else []

    def sample_timestamp():
        base_timestamp = sample_value(BASE_TIMESTAMPS)
        return base_timestamp and base_timestamp + timedelta(
            seconds=rng.choice(OFFSET_SECONDS)
        )

    def sample_date():
        return rng.choice(
            [date(2024, 11, 25), date(2025, 1, 28), date(2025, 6, 26)]
        ) + timedelta(rng.randrange(9))

    def sample_timestamp_string():
        timestamp = sample_timestamp() or BASE_TIMESTAMPS[0]
        return sample_value(
            [
                *[str(timestamp), timestamp.isoformat(), f" {timestamp} "] * 4,
                str(timestamp.date()),
                rng.choice(BAD_DATES + BAD_TIMES),
            ]
        )

    def sample_date_string():
        date_strings = [
            *[str(sample_date())] * 6,
            f" {sample_date()} ",
            f"start {sample_date()}",
            f"2024-13-01 or {sample_date()}",
        ]
        return sample_value([*date_strings, rng.choice(BAD_DATES)])

    def sample_phone():
        return sample_value(
            [
                "000-000-0000",
                "555-01",
                f"555-0{rng.randrange(900):03}",
                f"(555) 0{rng.randrange(900):03}",
            ]
        )

    def generate_rows(count, row_factory):
        rows = []
        for _ in range(count):
            new_row, roll = row_factory(), rng.random()
            if rows and roll < 0.3:
                changed_columns = rng.sample(list(new_row), k=int(roll < 0.15))
                new_row = {
                    **rng.choice(rows),
                    **{name: new_row[name] for name in changed_columns},
                }
            rows.append({**new_row, SYNCED_AT_COLUMN: rng.choice(SYNC_TIMESTAMPS)})
        return rows

    def make_session():
        return {
            "session_id": sample_value(SESSION_IDS[:-4], hot_key=777),
            "client_id": sample_value(CLIENT_IDS, hot_key="500"),
            "session_at": sample_timestamp_string(),
            "ip": sample_value(["192.0.2.1", "192.0.2.10", "2001:db8::1"]),
            "os": sample_value(["iOS", "ios ", "Linux", "", " ", "ÄOS"]),
        }

    def make_item_view():
        quantities = [0, 0, 0, 1, 1, 2, 0.4, 0.49999999999999994, 0.5, 2.5, -0.5, -1]
        prices = [0, 0.004, 1.005, 2.675, 10, 10, 10.5, 19.99, -3, 123456789.125]
        return {
            "session_id": sample_value(SESSION_IDS[4:], hot_key=777),
            "item_name": sample_value(ITEM_NAMES, hot_key="desk"),
            "item_view_at": sample_timestamp(),
            "add_to_cart_quantity": sample_value(
                quantities + include_if_load_errors([float("nan"), float("inf"), 1e38])
            ),
            "remove_from_cart_quantity": sample_value([0, 0, 0, 0, 0, 1, 2, -1]),
            "price_per_unit": sample_value(
                prices + include_if_load_errors([float("nan"), float("-inf"), 1e16])
            ),
        }

    def make_page_view():
        return {
            "session_id": sample_value(SESSION_IDS, hot_key=777),
            "page_name": sample_value(["home", "Home ", "", " ", "unknown", "a\t"]),
        }

    def make_order():
        return {
            "order_id": sample_value(ORDER_IDS),
            "session_id": sample_value(SESSION_IDS[::2] + SESSION_IDS[:8], hot_key=777),
            "order_at": sample_timestamp(),
            "client_name": sample_value(
                ["Ana Bel", "ana bel", "", 'O"Hal, Jo', "Žofia"]
            ),
            "payment_method": sample_value(["card", " Card", "", "unknown", "wallet"]),
            "payment_info": sample_value(
                ["", " ", f"token-{rng.randrange(900)}", f" token-{rng.randrange(900)}"]
            ),
            "shipping_address": sample_value(
                ["1 Elm Way\nTown", "1 Elm Way, Town", "back\\slash\r\n\u2028", ""]
            ),
            "shipping_cost": sample_value(
                [
                    "7.5",
                    "7.50",
                    " 7.505 ",
                    "-7.505",
                    ".5",
                    "+7.",
                    "$7",
                    "7,5",
                    "1e3",
                    "",
                    "9" * 20,
                ]
            ),
            "state": sample_value(["North", "north ", "", "SÜD"]),
            "phone": sample_phone(),
            "tax_rate": sample_value(
                [
                    "0.06",
                    ".06",
                    "0",
                    "-0",
                    " 0.0725 ",
                    *include_if_load_errors(["", "7%", "1e-2", "9" * 400]),
                ]
            ),
        }

    def make_return():
        return {
            "order_id": sample_value(
                [*map(str, ORDER_IDS[:70]), "#5", "05", "5.0", "5 ", "", "99999"]
            ),
            "returned_at": sample_value(
                [sample_date(), (sample_timestamp() or BASE_TIMESTAMPS[0]).date()]
            ),
            "is_refunded": sample_value(
                ["yes", "YES", "true", "True", "no", "false", " true", "yes ", "Y", ""]
            ),
        }

    def make_expense():
        expense_types = [
            "tech tool",
            " Warehouse ",
            "OTHER",
            "hr",
            "hr\t",
            "\xa0hr",
            "a,\n\\b",
            "",
            " ",
            "\t",
        ]
        amounts = [
            "$1,234.50",
            "1234.505",
            "-$7.25",
            "($7.25)",
            "€1.234,50",
            "",
            " ",
            "0",
            ' "5" \r\n',
            "99999999.99",
        ]
        return {
            "expense_date": sample_value([sample_date()]),
            "expense_type": sample_value(expense_types),
            "expense_amount": sample_value(
                amounts
                + include_if_load_errors(["n/a", "12-15", "1.2.3", "99999999.995"])
            ),
        }

    def make_hire():
        return {
            "employee_id": sample_value(range(1, 30), hot_key=1),
            "hire_date": sample_date_string(),
            "city": sample_value(["Alba", "alba ", "", "Brig"]),
            "title": sample_value(["Picker", " picker", "Driver", ""]),
            "annual_salary": sample_value(
                [
                    Decimal(0),
                    Decimal(36500),
                    Decimal(36500),
                    Decimal(rng.randrange(10**7)) / 100,
                ]
            ),
        }

    def make_quit():
        return {
            "employee_id": sample_value([*range(1, 20), 99], hot_key=1),
            "quit_date": sample_date_string(),
        }

    return {
        "web_sessions": generate_rows(160, make_session),
        "web_item_views": generate_rows(1500, make_item_view),
        "web_page_views": generate_rows(150, make_page_view),
        "web_orders": generate_rows(260, make_order),
        "gd_returns": generate_rows(90, make_return),
        "gd_expenses": generate_rows(150, make_expense),
        "gd_hr_joins": generate_rows(110, make_hire),
        "gd_hr_quits": generate_rows(50, make_quit),
    }


def split_into_random_batches(
    tables: dict[str, list[dict]], num_batches: int
) -> list[dict[str, list[dict]]]:
    """Split each table's rows into random batches, regardless of timestamp or key."""
    rng = random.Random(0)
    shuffled = {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}
    return [
        {table: rows[batch_index::num_batches] for table, rows in shuffled.items()}
        for batch_index in range(num_batches)
    ]
