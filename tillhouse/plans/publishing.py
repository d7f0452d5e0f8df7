"""Jobs that publish the six tables, together or individually.

Each single-table job returns the table's rows. If a load error blocks publishing, the job emits a
``LoadErrorWarning``, records the run as failed, keeps the stored table's previous contents, and returns the
unpublished rows. Without a ``target``, tables are written to the persistent location of the ``analytics`` schema.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dates import TODAY
from tillhouse.marts.conventions import Conventions
from tillhouse.marts.definitions import MARTS
from tillhouse.operators.joins import union_all
from tillhouse.plans.layers import expose_layers
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.keys import key_profile, check_keys
from tillhouse.session import run_concurrently

log = logging.getLogger(__name__)


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    today: date = TODAY,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Run a full refresh: register the views, publish the six tables and test their keys.

    Returns one row per table with its key counts and whether it was published or blocked by a load error. Failed key
    tests are logged and stored in ``audit/key_profile``, but do not block publishing. Rerunning on the same input
    changes no rows.
    """
    warehouse = Warehouse(spark, target, conventions)
    tasks = [
        lambda: warehouse.refresh(source_dir, today),
        lambda: expose_layers(spark, source_dir, today, conventions),
    ]
    result, _ = run_concurrently(spark, tasks)
    is_published = ~F.col("table_name").isin(result.held_back)
    profile = warehouse.audit("key_profile").replace(
        key_profile(result.rows).withColumn("published", is_published)
    )
    for test in check_keys(profile).collect():
        level = logging.INFO if test.status == "pass" else logging.WARNING
        log.log(
            level,
            "%s: %s.%s %s, %d failures",
            test.status,
            test.model,
            test.column_name,
            test.test,
            test.failures,
        )
    return profile.drop("repeated_keys")


def resume_build(
    spark: SparkSession,
    source_dir: str,
    target: str,
    today: date = TODAY,
    conventions: Conventions = Conventions(),
    despite_load_errors: bool = False,
) -> DataFrame:
    """Resume an interrupted refresh, skipping tables already published from the same input.

    Returns one row per stored table, with the run that wrote it and its row count.
    """
    warehouse = Warehouse(spark, target, conventions)
    warehouse.refresh(
        source_dir, today, resume=True, despite_load_errors=despite_load_errors
    )
    tables = {name: warehouse.table(name) for name in MARTS}
    return union_all(
        table.read().selectExpr(
            f"'{name}' AS table_name",
            f"{table.version().notes['run']} AS built_in_run",
            "count(*) AS row_count",
        )
        for name, table in tables.items()
        if table.exists()
    )


def fact_order(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Publish one row per order with its client, cart, revenue and refund.

    Orders with multiple versions are deduplicated by keeping the one with the lowest client, session and timestamp.
    Revenue is the value of the session's entire cart, and net revenue is 0 if any return record is marked 'yes'.
    """
    return _publish(Warehouse(spark, target, conventions), source_dir, "fact_order")


def fact_session(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Publish one row per session with its page, item and cart activity.

    Client, start time, IP address and OS are each the minimum across the session's rows. Views are not deduplicated,
    and views with no matching session are dropped.
    """
    return _publish(Warehouse(spark, target, conventions), source_dir, "fact_session")


def dim_client(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Publish one row per client with the latest device and the session and order history.

    Orders are joined to clients through sessions, so orders from a session with two clients are attributed to both. A
    session with a missing or unparseable timestamp is treated as the latest.
    """
    return _publish(Warehouse(spark, target, conventions), source_dir, "dim_client")


def dim_sku(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Publish units sold and returned, mean price and net revenue per item.

    The joins fan out: a cart row counts once per version of each order in its session, times that order's return
    records, and is refunded where a record is marked 'true'. ``sku_sales_counted_once`` avoids this double counting.
    """
    return _publish(Warehouse(spark, target, conventions), source_dir, "dim_sku")


def dim_employee(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Publish each hire record joined to every quit record for the same employee, with values as entered.

    Nothing is parsed or deduplicated, so duplicates fan out in the join. See ``employee_spells`` for the clean history.
    """
    return _publish(Warehouse(spark, target, conventions), source_dir, "dim_employee")


def dim_finance(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    today: date = TODAY,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Publish daily profit and loss on a continuous date spine, sorted by date.

    The spine runs from the first order, expense, hire or quit to the last, capped at ``today`` and at 10,000 days.
    Booked costs use the HR expenses; estimated costs use 1/365 of each active employee's annual salary instead.
    """
    return _publish(
        Warehouse(spark, target, conventions), source_dir, "dim_finance", today
    )


def _publish(
    warehouse: Warehouse, source_dir: str, name: str, today: date = TODAY
) -> DataFrame:
    return warehouse.refresh(source_dir, today, [name]).rows[name]
