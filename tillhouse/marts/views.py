"""SQL definitions of the six mart tables over the base views, since the catalog can only store views as SQL text.

Column expressions are shared with the DataFrame code. Only the joins are reimplemented, with the same structure:
each side is first aggregated to one row per join key, and payroll is a running total of changes.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from tillhouse.functions import parsing
from tillhouse.functions.amounts import MONEY_TYPE
from tillhouse.marts import carts, clients, employees, finance, orders, sessions, skus
from tillhouse.marts.conventions import Conventions
from tillhouse.operators.joins import SALT_BUCKETS
from tillhouse.staging import rules
from tillhouse.storage.catalog import quoted

_SESSIONS_SQL = f"SELECT session_id, client_id, {rules.SESSION_TIME} AS session_at_ts, ip, os FROM base.base_sessions"

_ITEM_VIEWS_SQL = """
    SELECT session_id, item_name, item_view_at_ts AS item_view_at, add_to_cart_quantity AS units_added,
           bigint(remove_from_cart_quantity) AS units_removed, price_per_unit AS price, units_added > 0 AS is_cart_row
    FROM base.base_item_view"""

_CART_LINES_SQL = (
    f"SELECT {', '.join(carts.LINE_EXPRS)} FROM ({_ITEM_VIEWS_SQL}) WHERE is_cart_row"
)


def build_view_queries(
    raw_relations: Mapping[str, str],
    today: date | None,
    conventions: Conventions,
    num_partitions: int,
) -> dict[str, str]:
    """Return the SQL query for each view, in dependency order.

    ``raw_relations`` maps the two HR sheets to their relations. If ``today`` is None, the finance view uses the
    current date at query time. The employee join fan-out is spread across ``num_partitions`` partitions.
    """
    return {
        "int_employee": _build_employee_query(
            raw_relations["gd_hr_joins"], raw_relations["gd_hr_quits"], num_partitions
        ),
        "int_session": _build_session_query(),
        "int_order": _build_order_query(conventions.order_refund_words),
        "int_client": _build_client_query(conventions.untimed_sessions_win),
        "int_sku": _build_sku_query(conventions.sku_refund_words),
        "int_finance": _build_finance_query(
            f"DATE '{today}'" if today else "current_date()", conventions.clean_hr
        ),
    }


def _comma_separated(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def _is_refund_sql(refund_words: Sequence[str]) -> str:
    return f"coalesce(array_contains(array({_comma_separated(map(quoted, refund_words))})::array<string>, lower(is_refunded)), false)"


def _lookup_join_sql(
    source_relation: str, lookup_relation: str, key: str, how: str = "LEFT"
) -> str:
    """Return a SQL relation equivalent to ``operators.joins.lookup_join``, which lets Spark split skewed keys."""
    left, right = (
        f"(SELECT *, hash({key}) AS _key FROM {relation})"
        for relation in (source_relation, lookup_relation)
    )
    return (
        f"(SELECT * EXCEPT (_key) FROM {left} {how} JOIN {right} USING (_key, {key}))"
    )


def _build_employee_query(hires: str, quits: str, num_partitions: int) -> str:
    hire_columns = _comma_separated(
        name for name in employees.COLUMNS if name != "quit_date"
    )
    return f"""
        WITH hires AS (
            SELECT {hire_columns}, count(*) AS hires, xxhash64({hire_columns}) & {SALT_BUCKETS - 1} AS salt FROM {hires} GROUP BY {hire_columns}
        ), quits AS (
            SELECT employee_id, quit_date, count(*) AS quits FROM {quits} GROUP BY employee_id, quit_date
        ), paired AS (
            SELECT *, hires * coalesce(quits, 1) AS times
            FROM (SELECT /*+ REPARTITION({num_partitions}, employee_id, salt) */ * FROM hires)
            LEFT JOIN {_lookup_join_sql("quits", "(SELECT DISTINCT employee_id, salt FROM hires)", "employee_id", "INNER")}
            USING (employee_id, salt)
        ), lots AS (
            SELECT /*+ REPARTITION({num_partitions}) */ *, explode(sequence(1, least(times, {SALT_BUCKETS}))) AS lot FROM paired
        )
        SELECT {_comma_separated(employees.COLUMNS)} FROM (SELECT *, explode(sequence(lot, times, {SALT_BUCKETS})) FROM lots)"""


def _build_session_query() -> str:
    return f"""
        WITH details AS (
            SELECT session_id, {_comma_separated(f"min({name}) AS {name}" for name in sessions.DETAIL_COLUMNS)}
            FROM ({_SESSIONS_SQL}) GROUP BY session_id
        ), pages AS (
            SELECT session_id, count(*) AS total_page_views, count(DISTINCT page_name) AS unique_pages_viewed
            FROM base.base_page_views GROUP BY session_id
        ), items AS (
            SELECT session_id, count(DISTINCT item_name) AS unique_items_viewed, {_comma_separated(sessions.ITEM_COUNT_AGGS)}
            FROM (SELECT {_comma_separated(sessions.ITEM_COUNT_EXPRS)} FROM ({_ITEM_VIEWS_SQL})) GROUP BY session_id
        )
        SELECT {_comma_separated(sessions.session_columns())}
        FROM details LEFT JOIN pages USING (session_id) LEFT JOIN items USING (session_id)"""


def _build_order_query(refund_words: Sequence[str]) -> str:
    sort_order = _comma_separated(
        f"{name} NULLS LAST" for name in orders.DEDUP_SORT_COLUMNS
    )
    return f"""
        WITH owners AS (
            SELECT session_id, min(client_id) AS client_id FROM base.base_sessions GROUP BY session_id
        ), versions AS (
            SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {sort_order}) AS place
            FROM {_lookup_join_sql("base.base_orders", "owners", "session_id")}
        ), carts AS (
            SELECT session_id, {_comma_separated(carts.CART_AGGS)} FROM ({_CART_LINES_SQL}) GROUP BY session_id
        ), refunds AS (
            SELECT order_id, min(returned_date) AS returned_date,
                   int(any({_is_refund_sql(refund_words)})) AS is_refunded_flag
            FROM base.base_returns GROUP BY order_id
        )
        SELECT order_id, session_id, client_id, order_at_ts, {_comma_separated(orders.CHECKOUT_COLUMNS)}, {_comma_separated(orders.METRIC_EXPRS)}
        FROM {_lookup_join_sql("versions LEFT JOIN refunds USING (order_id)", "carts", "session_id")}
        WHERE place = 1"""


def _build_client_query(nulls_as_latest: bool) -> str:
    recency_key = _comma_separated(
        f"isnull({name}), {name}" if nulls_as_latest else name
        for name in clients.RECENCY_COLUMNS
    )
    return f"""
        WITH visits AS (
            SELECT client_id, max(struct({recency_key})) AS latest, count(DISTINCT session_id) AS total_sessions,
                   min(session_at_ts) AS first_session_at, max(session_at_ts) AS last_session_at
            FROM ({_SESSIONS_SQL}) GROUP BY client_id
        ), held AS (
            SELECT DISTINCT session_id, client_id FROM base.base_sessions
        ), summaries AS (
            SELECT session_id, count(DISTINCT order_id) AS total_orders, {_comma_separated(clients.SESSION_ORDER_AGGS)}
            FROM base.base_orders GROUP BY session_id
        ), places AS (
            SELECT DISTINCT order_id, session_id FROM base.base_orders WHERE session_id IS NOT NULL
        ), moved_ids AS (
            SELECT order_id FROM places GROUP BY order_id HAVING count(*) > 1
        ), moved AS (
            SELECT * FROM {_lookup_join_sql("places", "moved_ids", "order_id", "INNER")}
        ), entries AS (
            SELECT client_id, total_orders, client_name, first_order_at, last_order_at
            FROM {_lookup_join_sql("held", "summaries", "session_id", "INNER")}
            UNION ALL
            SELECT client_id, count(DISTINCT order_id) - count(*), NULL, NULL, NULL
            FROM {_lookup_join_sql("held", "moved", "session_id", "INNER")} GROUP BY client_id
        ), histories AS (
            SELECT client_id, {_comma_separated(clients.ORDER_ROLLUP_AGGS)} FROM entries GROUP BY client_id
        )
        SELECT {_comma_separated(clients.COLUMNS)} FROM visits LEFT JOIN histories USING (client_id)"""


def _build_sku_query(refund_words: Sequence[str]) -> str:
    return f"""
        WITH parcels AS (
            SELECT order_id, count(*) AS times, count_if({_is_refund_sql(refund_words)}) AS times_refunded
            FROM base.base_returns GROUP BY order_id
        ), weights AS (
            SELECT session_id, sum(coalesce(times, 1)) AS times, sum(zeroifnull(times_refunded)) AS times_refunded
            FROM {_lookup_join_sql("base.base_orders", "parcels", "order_id")} GROUP BY session_id
        ), totals AS (
            SELECT item_name, {_comma_separated(f"sum({expr}) AS {name}" for name, expr in skus.SALES_EXPRS.items())}
            FROM {_lookup_join_sql(f"({_CART_LINES_SQL})", "weights", "session_id", "INNER")} GROUP BY item_name
        )
        SELECT item_name, {_comma_separated(skus.FIGURES)} FROM totals"""


def _build_finance_query(today: str, clean_hr: bool) -> str:
    sales_exprs = {
        "gross_revenue": "gross_item_revenue",
        "refunded_revenue": "gross_item_revenue - net_item_revenue",
        "net_revenue": "net_item_revenue",
        "shipping_cost": "shipping_cost",
    }
    expense_exprs = {
        name: f"if(lower(trim(expense_type)) = '{expense_type}', expense_amount, 0)"
        for expense_type, name in finance.EXPENSE_COLUMNS.items()
    }

    def sums_sql(exprs: Mapping[str, str]) -> str:
        return _comma_separated(
            f"sum({expr}) AS {name}" for name, expr in exprs.items()
        )

    def daily_value_sql(name: str) -> str:
        return f"zeroifnull(if(finance_date = day, {name}, 0))"

    def active_total_sql(name: str) -> str:
        started = daily_value_sql(f"{name}_in")
        ended = daily_value_sql(f"{name}_out")
        return f"sum({started} - {ended}) OVER (ORDER BY finance_date) + {ended}"

    return f"""
        WITH staff AS (
            SELECT employee_id, annual_salary,
                   {rules.HIRE_DATE if clean_hr else parsing.read_date("hire_date")} AS hired,
                   CASE WHEN {rules.QUIT_DATE} <= {today} THEN {rules.QUIT_DATE} END AS quit,
                   hired <= coalesce(quit, hired) AS is_ever_active
            FROM intermediate.int_employee
        ), spans AS (
            SELECT hired, quit, 0L AS heads, if(is_ever_active, annual_salary, 0) AS salary FROM staff
            UNION ALL
            SELECT min(hired), if(count(quit) = count(*), max(quit), NULL), 1L, 0
            FROM staff WHERE is_ever_active AND employee_id IS NOT NULL GROUP BY employee_id
        ), moves AS (
            SELECT day, sum(if(starts, heads, 0)) AS heads_in, sum(if(starts, 0, heads)) AS heads_out,
                   sum(if(starts, salary, 0)) AS salary_in, sum(if(starts, 0, salary)) AS salary_out
            FROM (SELECT heads, salary, stack(2, hired, true, quit, false) AS (day, starts) FROM spans) GROUP BY day
        ), sales AS (
            SELECT date(order_at_ts) AS day, {sums_sql(sales_exprs)} FROM intermediate.int_order GROUP BY day
        ), bills AS (
            SELECT expense_date AS day, {sums_sql(expense_exprs)} FROM base.base_expenses GROUP BY day
        ), ledger AS (
            SELECT *, least(coalesce(lead(day) OVER (ORDER BY day) - 1, day), {today},
                            min(day) OVER (ORDER BY day) + {finance.MAX_CALENDAR_DAYS - 1}) AS until
            FROM sales FULL JOIN bills USING (day) FULL JOIN moves USING (day)
            WHERE day IS NOT NULL
        ), calendar AS (
            SELECT finance_date, {_comma_separated(f"cast({daily_value_sql(name)} AS {MONEY_TYPE}) AS {name}" for name in sales_exprs | expense_exprs)},
                   {active_total_sql("heads")} AS active_employee_count,
                   double({active_total_sql("salary")}) / {employees.DAYS_PER_YEAR} AS estimated_payroll_expense
            FROM (SELECT *, explode(sequence(day, until)) AS finance_date FROM ledger WHERE day <= until)
        )
        SELECT {_comma_separated(finance.COLUMNS)} FROM calendar"""
