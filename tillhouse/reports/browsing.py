"""Browsing reports. Some session IDs never expire, so these reports avoid sorting an entire session in a single task."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum, safe_divide
from tillhouse.functions.text import label
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_hour,
    seconds_between,
    time_bucket,
    whole_seconds_between,
)
from tillhouse.operators.joins import lookup_join, semi_join
from tillhouse.operators.totals import sum_by_key
from tillhouse.staging.shop import Shop, load_shop, with_string_ids
from tillhouse.storage.scratch import materialize

VISIT_GAP_SECONDS = 30 * 60
MAX_HUMAN_VIEWS_PER_MINUTE = 29
MAX_HUMAN_SESSION_SECONDS = SECONDS_PER_DAY

_IS_TIMED = "session_id IS NOT NULL AND item_view_at IS NOT NULL"


def build_funnel(shop: Shop) -> DataFrame:
    """Build the conversion funnel by day and OS. Each input is reduced to one row per session before the joins."""
    sessions = (
        shop.sessions.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            F.to_date(F.min("session_at_ts")).alias("session_date"),
            label(F.min("os")).alias("os"),
        )
    )
    viewing_sessions = shop.item_views.groupBy("session_id").agg(
        F.max("is_cart_row").alias("carted")
    )
    ordering_sessions = shop.ordering_sessions.withColumn("ordered", F.lit(True))
    return (
        sessions.join(viewing_sessions, "session_id", "left")
        .join(ordering_sessions, "session_id", "left")
        .groupBy("session_date", "os")
        .agg(
            F.expr("count(*) AS session_count"),
            F.expr("count(carted) AS viewing"),
            F.expr("count_if(carted) AS carting"),
            F.expr("count_if(ordered AND carted) AS ordering"),
            F.expr("count_if(ordered AND carted IS NOT TRUE) AS ordering_without_cart"),
        )
        .withColumn("conversion_rate", safe_divide("ordering", "session_count"))
    )


def compute_conversion_by_page(
    page_views: DataFrame, ordering_sessions: DataFrame
) -> DataFrame:
    """Compute traffic and conversion metrics for each page name.

    Each session is also attributed to its alphabetically first page. Summing these attributions over all pages counts
    every session once, so the overall conversion rate needs no second scan of the views.
    """
    views = page_views.filter("session_id IS NOT NULL")
    session_pages = views.groupBy(
        "session_id", label("page_name").alias("page_name")
    ).agg(F.count("*").alias("views"))
    sessions = (
        session_pages.groupBy("session_id")
        .agg(
            F.sum("views").alias("session_views"),
            F.min("page_name").alias("first_page"),
        )
        .join(
            ordering_sessions.withColumn("ordered", F.lit(True)), "session_id", "left"
        )
    )
    page_stats = materialize(
        lookup_join(session_pages, sessions, "session_id")
        .groupBy("page_name")
        .agg(
            F.expr("sum(views) AS page_views"),
            F.expr("count(*) AS session_count"),
            F.expr("count_if(views = session_views) AS only_page_sessions"),
            F.expr("count(ordered) AS ordering_sessions"),
            F.expr("count_if(page_name = first_page) AS credited"),
            F.expr("count_if(page_name = first_page AND ordered) AS credited_ordering"),
        )
    )
    overall_rate = page_stats.select(
        safe_divide("sum(credited_ordering)", "sum(credited)")
    ).scalar()
    return (
        page_stats.drop("credited", "credited_ordering")
        .withColumn(
            "conversion_rate", safe_divide("ordering_sessions", "session_count")
        )
        .withColumn("lift", safe_divide("conversion_rate", overall_rate))
    )


def visits(item_views: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than ``gap_seconds``.

    Views are grouped into time buckets of ``gap_seconds``. A visit boundary cannot fall within a bucket, so the window
    runs over a session's non-empty buckets, whose number per day is bounded. Only the distinct item count requires a
    second scan of the views.
    """
    views = item_views.filter(_IS_TIMED).withColumn(
        "slot", time_bucket("item_view_at", gap_seconds)
    )
    session_window = Window.partitionBy("session_id").orderBy("slot")
    is_same_visit = (
        seconds_between(F.lag("ended_at").over(session_window), "started_at")
        <= gap_seconds
    )
    buckets = materialize(
        views.groupBy("session_id", "slot")
        .agg(
            F.min("item_view_at").alias("started_at"),
            F.max("item_view_at").alias("ended_at"),
            F.count("*").alias("item_views"),
            F.sum("cart_value").alias("cart_value"),
        )
        .withColumn("begins", F.when(is_same_visit, 0).otherwise(1))
        .withColumn("visit_number", F.sum("begins").over(session_window))
    )
    visit_keys = ["session_id", "visit_number"]
    totals = buckets.groupBy(*visit_keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("item_views").alias("item_views"),
        money_sum("cart_value").alias("cart_value"),
    )
    # Most sessions have one visit. Once materialized, the buckets of later visits are often small enough to broadcast.
    later_buckets = materialize(
        buckets.filter("visit_number > 1").select(*visit_keys, "slot")
    )
    item_counts = (
        lookup_join(views, later_buckets, ["session_id", "slot"])
        .fillna({"visit_number": 1})
        .groupBy(*visit_keys)
        .agg(F.count_distinct("item_name").alias("distinct_items"))
    )
    joined = with_string_ids(totals.join(item_counts, visit_keys))
    return joined.select(
        *visit_keys,
        "started_at",
        "ended_at",
        "item_views",
        "distinct_items",
        "cart_value",
    )


def compute_peak_views_per_minute(views: DataFrame) -> DataFrame:
    """Compute each session's maximum view count in any sliding 60-second window.

    Each view emits +1 at its timestamp and -1 a minute later, so the peak is the maximum running sum of these deltas.
    The sum is partitioned by hour: a view whose minute crosses into the next hour emits another +1 at that hour's start.
    """
    intervals = views.selectExpr(
        "session_id",
        "item_view_at AS start",
        "item_view_at + INTERVAL 1 MINUTE AS stop",
    )
    deltas = intervals.withColumns(
        {"first": truncate_to_hour("start"), "last": truncate_to_hour("stop")}
    ).selectExpr(
        "session_id",
        "stack(3, first, start, 1, last, stop, -1, last, last, if(first < last, 1, 0)) AS (hour, at, step)",
    )
    running_count = F.sum("step").over(
        Window.partitionBy("session_id", "hour").orderBy("at")
    )
    view_counts = sum_by_key(
        deltas.filter("step <> 0"), "session_id", "hour", "at"
    ).withColumn("in_view", running_count)
    return view_counts.groupBy("session_id").agg(
        F.max("in_view").alias("peak_minute_views")
    )


def detect_crawlers(item_views: DataFrame) -> DataFrame:
    """Find likely crawler sessions, prefiltering to those with enough views or duration to exceed a threshold."""
    views = item_views.filter(_IS_TIMED)
    duration = whole_seconds_between("min(item_view_at)", "max(item_view_at)")
    candidates = materialize(
        views.groupBy("session_id")
        .agg(F.count("*").alias("item_views"), duration.alias("span_seconds"))
        .filter(
            f"item_views > {MAX_HUMAN_VIEWS_PER_MINUTE} OR span_seconds > {MAX_HUMAN_SESSION_SECONDS}"
        )
    )
    candidate_views = semi_join(views, candidates.select("session_id"))
    item_counts = candidate_views.groupBy("session_id").agg(
        F.count_distinct("item_name").alias("distinct_items")
    )
    stats = candidates.join(item_counts, "session_id").join(
        compute_peak_views_per_minute(candidate_views), "session_id"
    )
    return (
        with_string_ids(stats)
        .selectExpr(
            "session_id",
            "item_views",
            "distinct_items",
            "peak_minute_views",
            "span_seconds",
            f"peak_minute_views > {MAX_HUMAN_VIEWS_PER_MINUTE} AS too_fast",
            f"span_seconds > {MAX_HUMAN_SESSION_SECONDS} AS too_long",
        )
        .filter("too_fast OR too_long")
    )


def conversion_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the sessions that reach the view, cart and order stages, by day and operating system.

    Shows where visitors drop off and whether a platform underperforms. A session is dated by its earliest parseable
    start time. Sessions that ordered without a cart are counted separately, not as conversions.
    """
    return build_funnel(load_shop(spark, source_dir))


def page_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the conversion rate of the sessions that viewed each page.

    Page names are trimmed and compared case-insensitively. ``lift`` is the page's rate divided by that of all sessions
    with a page view, and ``only_page_sessions`` counts the sessions that viewed no other page.
    """
    shop = load_shop(spark, source_dir)
    return compute_conversion_by_page(shop.page_views, shop.ordering_sessions)


def item_view_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each session's item views into visits at inactivity gaps of over 30 minutes.

    Some session IDs never expire, so a session can span several visits. Returns one row per visit, numbered within its
    session, with its start and end times, view count, distinct item count and the value added to the cart.
    """
    return visits(load_shop(spark, source_dir).item_views)


def crawler_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report likely crawler sessions, which inflate the view counts.

    A session is flagged for 30 or more item views within any 60 seconds, or over a day between its first and last view.
    """
    return detect_crawlers(load_shop(spark, source_dir).item_views)
