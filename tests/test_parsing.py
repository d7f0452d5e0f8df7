import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest

from tillhouse.functions import parsing, text, times

DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    "  2024-02-29 ": date(2024, 2, 29),
    **dict.fromkeys(
        [
            "2023-02-29",
            "2024",
            "2024-2-9",
            "0000-01-01",
            "2024-02-29\n",
            "\t2024-02-29",
            "２０２４-02-29",
        ]
    ),
    **dict.fromkeys(["on 2024-02-29", "2024-02-29 10:00:00", "", None]),
}
DATE_EXTRACTION_CASES = {
    "start 2021-03-15": date(2021, 3, 15),
    "12021-03-155": date(2021, 3, 15),
    "from 2021-03-15, trial to 2021-09-15": date(2021, 3, 15),
    **dict.fromkeys(["2023-02-30 or 2023-03-01", "15.03.2021", "", None]),
}
TIMESTAMP_CASES = {
    "2024-03-10": datetime(2024, 3, 10),
    " 2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
    "2024-03-10 02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
    **dict.fromkeys(
        f"2024-03-10 {time_str}"
        for time_str in [
            "24:00:00",
            "23:59:60",
            "02:30",
            "02:30:00Z",
            "02:30:00.1234567",
        ]
    ),
}
MONEY_CASES = {
    "7": Decimal("7.00"),
    "+7.": Decimal("7.00"),
    " -7.505 ": Decimal("-7.51"),
    ".5": Decimal("0.50"),
    "9" * 16: Decimal("9" * 16),
    **dict.fromkeys(
        [
            "$7",
            "7,5",
            "1e3",
            ".",
            "-",
            "1.2.3",
            "7\n",
            "9" * 17,
            "9" * 16 + ".995",
            "NaN",
            "",
        ]
    ),
}
FRACTION_CASES = {
    ".06": 0.06,
    "-0": 0.0,
    **dict.fromkeys(["6%", "1e-2", "0.06d", "Infinity", "9" * 400]),
}


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"raw": list(values)}))
    return [
        row[0]
        for row in (df.selectExpr if isinstance(expression, str) else df.select)(
            expression
        ).collect()
    ]


@pytest.mark.parametrize(
    "reader, cases",
    [
        (parsing.read_date, DATE_CASES),
        (parsing.find_date, DATE_EXTRACTION_CASES),
        (parsing.read_time, TIMESTAMP_CASES),
        (parsing.read_cents, MONEY_CASES),
        (parsing.read_fraction, FRACTION_CASES),
    ],
)
def test_parsers_accept_only_exact_formats(spark, reader, cases):
    assert dict(zip(cases, evaluate(spark, reader("raw"), cases))) == cases


def test_strip_currency_removes_formatting_without_parsing(spark):
    amounts = ["$1,234.50", "-$7.25", "($7.25)", "€1.234,50"]
    assert evaluate(spark, parsing.strip_currency("raw"), amounts) == [
        "1234.50",
        "-7.25",
        "7.25",
        "1.23450",
    ]


@pytest.mark.parametrize(
    "reader, unit, limit",
    [(parsing.whole_units, "1", 10**38), (parsing.whole_cents, "0.01", 10**16)],
)
def test_doubles_round_half_up_from_decimal_representation(spark, reader, unit, limit):
    rng = random.Random(5)
    numbers = [
        0.0,
        -0.0,
        0.5,
        -0.5,
        2.5,
        0.49999999999999994,
        1.005,
        2.675,
        5e-324,
        2e23,
        2.0**60,
        1e16,
        1e38,
        1e300,
    ]
    numbers += [
        math.nextafter(1e16, 0),
        math.nextafter(1e38, 0),
        math.inf,
        -math.inf,
        math.nan,
    ]
    numbers += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(20), rng.randrange(4))
        for _ in range(3000)
    ]

    def reference_round(number):
        if not math.isfinite(number) or abs(Decimal(repr(number))) >= limit:
            return None
        return Decimal(repr(number)).quantize(
            Decimal(unit), ROUND_HALF_UP, Context(prec=60)
        )

    assert evaluate(spark, reader("raw"), numbers) == list(
        map(reference_round, numbers)
    )


def test_label_lowercases_and_trims_only_spaces(spark):
    assert evaluate(spark, text.label("raw"), [" SÜD ", "a\t", "  ", None]) == [
        "süd",
        "a\t",
        "unknown",
        "unknown",
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_values = ["2024-03-10 02:30:00.5"]
    ts = times.as_column(parsing.read_time("raw"))
    assert evaluate(spark, times.truncate_to_hour(ts), gap_values) == [
        datetime(2024, 3, 10, 2)
    ]
    assert evaluate(
        spark,
        times.seconds_between(times.timestamp_literal(date(2024, 3, 10)), ts),
        gap_values,
    ) == [Decimal("9000.5")]
