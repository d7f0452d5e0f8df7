"""SCD Type 2 history of each client's IP address and operating system, with support for late-arriving sessions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dates import LOAD_CUTOFFS
from tillhouse.incremental.merging import SourceState, MergedTable
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.ordered import with_adjacent_value
from tillhouse.operators.picking import greatest_row
from tillhouse.staging.shop import Shop, with_string_ids
from tillhouse.storage.scratch import materialize


def deduplicate_sessions_by_time(sessions: DataFrame) -> DataFrame:
    """Keep one session per client and timestamp, using the same tie-breaking rule as ``dim_client``."""
    return (
        sessions.groupBy("client_id", "session_at_ts")
        .agg(greatest_row(["session_id", "ip", "os"], nulls_win=True).alias("kept"))
        .select("client_id", "session_at_ts", "kept.session_id", "kept.ip", "kept.os")
    )


def build_device_versions(sightings: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows. Each change of IP address or OS starts a version that is valid until the next change."""
    device_expr = "struct(ip, os)"
    observations = sightings.selectExpr(
        "client_id", "session_at_ts AS valid_from", "ip", "os"
    )
    with_previous = with_adjacent_value(
        observations, ["client_id"], "valid_from", "before", device_expr, step=-1
    )
    changes = with_previous.filter(f"before IS DISTINCT FROM {device_expr}").drop(
        "before"
    )
    versions = with_adjacent_value(
        changes, ["client_id"], "valid_from", "valid_to", "valid_from", step=1
    )
    return versions.selectExpr(
        "client_id",
        "valid_from",
        "valid_to",
        "ip",
        "os",
        "valid_to IS NULL AS is_current",
    )


class DeviceHistory(MergedTable):
    """SCD Type 2 table that recomputes only current versions and those ending at or after a client's earliest new session."""

    name, key, sources = (
        "client_device_history",
        ("client_id", "valid_from"),
        ("web_sessions",),
    )

    def digest(self, batch: Shop) -> dict[str, DataFrame]:
        valid_sessions = with_string_ids(batch.sessions).filter(
            "client_id IS NOT NULL AND session_at_ts IS NOT NULL"
        )
        return {"sightings": deduplicate_sessions_by_time(valid_sessions)}

    def merge(self, number: int, sightings: SourceState) -> None:
        if not self.table.exists():
            return self.table.add(build_device_versions(sightings.new), batch=number)
        earliest_new = materialize(
            sightings.new.groupBy("client_id").agg(
                F.min("session_at_ts").alias("since")
            )
        )
        existing = self.table.rows_of(earliest_new.select("client_id"))
        affected = lookup_join(existing, earliest_new, "client_id", "inner").filter(
            "is_current OR valid_to >= since"
        )
        affected_keys = materialize(affected.select(*self.key))
        start_times = union_all(
            [earliest_new, affected_keys.withColumnRenamed("valid_from", "since")]
        )
        recompute_from = start_times.groupBy("client_id").agg(
            F.min("since").alias("since")
        )
        sessions = sightings.of(earliest_new.select("client_id"))
        to_replay = lookup_join(sessions, recompute_from, "client_id", "inner").filter(
            "session_at_ts >= since"
        )
        self.table.add(
            build_device_versions(deduplicate_sessions_by_time(to_replay)),
            batch=number,
            clear=affected_keys,
        )


def client_device_history(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each client's IP address and operating system.

    ``dim_client`` stores only the latest device. Here each version is valid from its first session until the next
    version starts, and the latest is flagged ``is_current``. Late-arriving sessions split or shift the affected versions,
    so validity intervals never overlap or leave gaps. Sessions without a client ID or a valid timestamp are ignored.
    """
    return DeviceHistory(spark, target).catch_up(source_dir, cuts)
