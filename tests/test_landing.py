"""Test ingestion of exported files. All contents, including the malformed records, are synthetic."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import tuples
from tillhouse.sources.expense_sheets import ExpenseSheets, load_expense_sheets
from tillhouse.sources.order_exports import OrderExports, load_order_exports

CSV_HEADER = "expense_date,expense_type,expense_amount\n"
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def test_sheet_load_preserves_text_and_quarantines_malformed_records(spark, tmp_path):
    records = '2024-05-02," a ""b"",\nü\\ ","$1,000"\n,,\nTotal,all,see above\n2024-02-30,hr,5\n'
    write(tmp_path / "in/2024-05/sheet.csv", CSV_HEADER + records)
    assert tuples(load_expense_sheets(spark, str(tmp_path / "in"), tmp_path)) == [
        (MAY, "loaded", None, None, None),
        (MAY, "loaded", date(2024, 5, 2), ' a "b",\nü\\ ', "$1,000"),
        *[(MAY, "quarantined", None, None, None)] * 2,
    ]
    quarantined = tuples(
        ExpenseSheets(spark, tmp_path).quarantine.read(), "text", "file_name"
    )
    assert [text for text, _ in quarantined] == [
        "2024-02-30,hr,5",
        "Total,all,see above",
    ]
    assert all(file_name.endswith("2024-05/sheet.csv") for _, file_name in quarantined)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_with_lf_and_crlf_endings(
    spark, tmp_path, ending
):
    write(
        tmp_path / "in/2024-05/sheet.csv",
        ending.join([CSV_HEADER.strip(), ',"a\nb\rc",5', ""]),
    )
    assert tuples(load_expense_sheets(spark, str(tmp_path / "in"), tmp_path)) == [
        (MAY, "loaded", None, "a\nb\rc", "5")
    ]


def test_reloading_sheet_overwrites_only_its_month_partition(spark, tmp_path):
    write(tmp_path / "in/2024-05/sheet.csv", CSV_HEADER + ",hr,1\nTotal,,\n")
    write(tmp_path / "in/2024-06/sheet.csv", CSV_HEADER + ",hr,2\n")

    def load(subdir):
        return tuples(
            load_expense_sheets(spark, str(tmp_path / subdir), tmp_path),
            "sheet_month",
            "expense_amount",
        )

    assert load("in") == load("in") == [(MAY, None), (MAY, "1"), (JUNE, "2")]
    write(tmp_path / "corrected/2024-05/sheet.csv", CSV_HEADER + ",hr,3\n")
    assert load("corrected") == [(MAY, "3"), (JUNE, "2")]
    write(tmp_path / "emptied/2024-05/sheet.csv", CSV_HEADER)
    assert load("emptied") == [(JUNE, "2")]


def test_each_export_is_loaded_exactly_once_regardless_of_file_age(spark, tmp_path):
    line = '{"order_id": 9007199254740993, "order_at": "2024-03-10T02:30:00.000001", "state": "", "phone": null}\n'
    write(
        tmp_path / "in/a/orders.json",
        line * 2 + '{"order_id": 5, "sta\n\n{"order_id": "five"}\nnull\n',
    )
    first_run_row = (9007199254740993, datetime(2024, 3, 10, 2, 30, 0, 1), "", None, 1)

    def load():
        orders_df = load_order_exports(spark, str(tmp_path / "in"), tmp_path)
        return tuples(orders_df, "order_id", "order_at", "state", "phone", "load_run")

    assert load() == load() == [first_run_row, first_run_row]
    os.utime(write(tmp_path / "in/b/orders.json", '{"order_id": 6}\n'), (1e9, 1e9))
    assert load() == [(6, None, None, None, 3), first_run_row, first_run_row]
    quarantined = tuples(
        OrderExports(spark, tmp_path).quarantine.read(), "text", "file_name"
    )
    assert [text for text, _ in quarantined] == [
        "null",
        '{"order_id": "five"}',
        '{"order_id": 5, "sta',
    ]
    assert all(file_name.endswith("a/orders.json") for _, file_name in quarantined)


def test_retry_after_failure_between_table_writes_creates_no_duplicates(
    spark, tmp_path
):
    def simulate_failure(*_):
        raise OSError("power cut")

    write(tmp_path / "in/orders.json", '{"order_id": 1}\n{"ord\n')
    failing_loader = OrderExports(spark, tmp_path)
    failing_loader.quarantine.add = simulate_failure
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_loader.load(str(tmp_path / "in"))
    assert load_order_exports(spark, str(tmp_path / "in"), tmp_path).count() == 1
    assert OrderExports(spark, tmp_path).quarantine.read().count() == 1
