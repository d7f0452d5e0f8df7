"""Analyst-facing descriptions of the published tables, used as table and column comments in the catalog.

Six columns are documented but not built; ``schema_drift`` reports them, and ``order_is_refunded`` and
``session_order_metrics`` compute them.
"""

DOCUMENTED_TABLES = {
    "dim_client": "One row per account, with its latest device and how long and how often it has visited and ordered",
    "dim_employee": "Every line of the hire sheet beside each leaving line of the same person, just as they were typed",
    "dim_finance": "Sales, bills, headcount, payroll and profit for every day of the books, without gaps",
    "dim_sku": "What each item has sold, how much of that came back, and what it earned",
    "fact_order": "One version of each order, with its buyer, the cart of its session and whether it was paid back",
    "fact_session": "One row per visit to the shop, with the pages and items it saw and what it did with the cart",
}

DOCUMENTED_COLUMNS = {
    "dim_client": {
        "client_id": "The account; null for all visitors who did not sign in",
        "client_name": "Greatest name typed on the account's orders",
        "ip": "Network address of the latest session",
        "os": "Operating system of the latest session",
        "first_session_at": "Start of the earliest timed session",
        "last_session_at": "Start of the latest timed session",
        "total_sessions": "Distinct sessions listed under the account",
        "first_order_at": "Earliest order time in those sessions",
        "last_order_at": "Latest order time in those sessions",
        "total_orders": "Distinct orders in those sessions",
    },
    "dim_employee": {
        "employee_id": "Staff number; repeats with every further hire or quit line",
        "hire_date": "First working day, as typed",
        "quit_date": "Last working day, as typed",
        "city": "Place of work, as typed",
        "annual_salary": "Pay per year",
        "title": "Role, as typed",
    },
    "dim_finance": {
        "finance_date": "Calendar day",
        "gross_revenue": "Cart value of the day's orders",
        "refunded_revenue": "Part of it that was later paid back",
        "net_revenue": "Part of it that the shop kept",
        "shipping_cost": "Shipping on the day's orders",
        "tech_tool_expense": "Bills of type 'tech tool'",
        "warehouse_expense": "Bills of type 'warehouse'",
        "other_expense": "Bills of type 'other'",
        "raw_hr_expense": "Bills of type 'hr'",
        "active_employee_count": "People employed that day",
        "estimated_payroll_expense": "A 365th of the salaries on active employee rows",
        "total_costs_booked": "Shipping and the four kinds of bills",
        "total_costs_estimated": "The same with payroll in place of HR bills",
        "booked_profit": "Net revenue less booked costs",
        "estimated_profit": "Net revenue less estimated costs",
    },
    "dim_sku": {
        "item_name": "The item, spelled exactly as shown",
        "gross_units_sold": "Cart units, once per order version and return line",
        "returned_units": "Those on refunded lines",
        "net_units_sold": "Those on the other lines",
        "avg_price_per_unit": "Mean price over the lines, not weighted by units",
        "net_revenue": "Value of the lines that were not refunded",
    },
    "fact_order": {
        "order_id": "The order; rows without an id share one null row",
        "session_id": "Session in which it was placed",
        "client_id": "Smallest account listed for that session",
        "order_at_ts": "Time of ordering",
        "client_name": "Buyer, as typed",
        "payment_info": "Payment token",
        "payment_method": "Means of payment, as typed",
        "phone": "Buyer's number, as typed",
        "shipping_address": "Where it was sent, as typed",
        "shipping_cost": "Charge for delivery; null if unreadable",
        "state": "Region it was sent to, as typed",
        "tax_rate": "Sales tax as a fraction",
        "unique_items_ordered": "Distinct items in the session's cart",
        "total_units_ordered": "Units put into that cart",
        "avg_price_per_unit": "Mean price over the cart rows, not weighted by units",
        "gross_item_revenue": "Value of the whole cart",
        "returned_date": "Day the first parcel came back",
        "is_refunded": "True if the money was paid back",
        "is_refunded_flag": "1 if the money was paid back, else 0",
        "net_item_revenue": "Value of the cart, or 0 once refunded",
    },
    "fact_session": {
        "session_id": "The visit; rows without an id share one null row",
        "client_id": "Smallest account listed for it",
        "session_at_ts": "Earliest readable start",
        "ip": "Smallest network address listed for it",
        "os": "Smallest operating system listed for it",
        "total_page_views": "Pages shown",
        "unique_pages_viewed": "Distinct page names among them",
        "total_item_views": "Looks at items",
        "unique_items_viewed": "Distinct item names among them",
        "total_add_to_cart_quantity": "Units put into the cart, negatives included",
        "total_remove_from_cart_quantity": "Units taken out of it, negatives included",
        "add_to_cart_events": "Looks that put something in",
        "remove_from_cart_events": "Looks that took something out",
        "first_item_view_at": "Time of the first look",
        "last_item_view_at": "Time of the last look",
        "total_orders": "Orders placed during the visit",
        "first_order_at": "Time of the first of them",
        "last_order_at": "Time of the last of them",
        "total_shipping_cost": "Shipping on those orders",
        "has_page_view": "1 if any page was shown",
        "has_item_view": "1 if any item was looked at",
        "has_add_to_cart": "1 if anything was put into the cart",
        "has_order": "1 if anything was ordered",
    },
}
