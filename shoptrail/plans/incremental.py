"""Incremental table updates for late-arriving files. Every step is safe to interrupt and rerun.

Each batch looks up only its own keys in a table and scans only the dates it needs in a log. Pass
a log read from a ``StoredLog`` so that the other partitions are pruned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from shoptrail import schemas
from shoptrail.functions.predicates import has
from shoptrail.operators.combining import semi_join, find_new_rows
from shoptrail.operators.prepare import with_day
from shoptrail.operators.profiles import assign_user_tiers, aggregate_user_totals
from shoptrail.operators.pruning import build_date_predicate
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sessions import session_summary
from shoptrail.operators.shaping import union_all
from shoptrail.sources.stores import AppendTable, KeyedTable
from shoptrail.workspace import materialize

UNCHANGED = "kept"
INSERTED = "inserted"
UPDATED = "updated"

_DAILY_EVENTS_SCHEMA = schemas.schema(schemas.EVENTS, day=schemas.DATE)
_TOTAL_COLUMNS = tuple(schemas.USER_TOTALS.names[1:])


def merge_late_actions(action_log: AppendTable, incoming: DataFrame) -> DataFrame:
    """Append the distinct incoming actions not yet in the log and return row counts per date.

    Deduplication scans only the partitions for the incoming dates.
    """
    incoming = materialize(
        incoming.select(*action_log.schema.names), "delivered-actions"
    )
    existing = action_log.read()
    new_version = action_log.append(
        find_new_rows(incoming, existing.filter(build_date_predicate(incoming, "date")))
    )
    stages = {
        "stored_rows": existing,
        "delivered_rows": incoming,
        "added_rows": action_log.rows_of(new_version),
        "total_rows": action_log.read(),
    }
    stage_flags = union_all(
        df.select("date", lit(1).alias(name)) for name, df in stages.items()
    )
    return stage_flags.groupBy("date").agg(
        *(count(name).alias(name) for name in stages)
    )


class _ChangeTrackedTable:
    """A table with one row per key and a ``change`` status relative to the initial load.

    A key added after the initial load stays ``inserted``, even if later batches update it.
    """

    def __init__(self, table: KeyedTable):
        self._table = table

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()

    def _fill(self, df: DataFrame) -> None:
        if not self._table.newest():
            self._table.replace(df.withColumn("change", lit(UNCHANGED)))

    def _upsert(self, updates: DataFrame, affected_keys: DataFrame) -> None:
        keys = list(self._table.keys)
        preexisting = self._table.lookup(affected_keys).filter(
            col("change") != INSERTED
        )
        updated_keys = preexisting.select(*keys, lit(UPDATED).alias("change"))
        self._table.upsert(
            updates.join(updated_keys, keys, "left").fillna(INSERTED, ["change"])
        )


def _get_session_date_ranges(actions: DataFrame) -> DataFrame:
    first_date = F.min("date").alias("first_date")
    last_date = F.max("date").alias("last_date")
    return actions.groupBy("session_id").agg(first_date, last_date)


class SessionTable(_ChangeTrackedTable):
    """A table that stores one summary per session, along with the session's date range."""

    def __init__(self, spark: SparkSession, path: str):
        date_range_schema = schemas.schema(
            first_date=schemas.DATE, last_date=schemas.DATE
        )
        table_schema = schemas.schema(
            schemas.SESSION_SUMMARIES, date_range_schema, change=schemas.TEXT
        )
        super().__init__(KeyedTable(spark, path, table_schema, ["session_id"]))

    def read(self) -> DataFrame:
        return super().read().drop("first_date", "last_date")

    def initialize(self, actions: DataFrame) -> None:
        """Build session summaries from the full log, unless the table is already initialized."""
        self._fill(self._summaries(actions))

    def apply(self, actions: DataFrame, incoming: DataFrame) -> None:
        """Recompute and upsert summaries for the sessions in ``incoming``, scanning their dates once.

        ``actions`` must include all earlier batches and may also include this one.
        """
        incoming = incoming.filter(has("session_id")).select(*actions.columns)
        incoming = materialize(incoming, "delivered-actions")
        date_ranges = union_all(
            [_get_session_date_ranges(incoming), self._table.lookup(incoming)]
        )
        actions_in_range = actions.filter(
            build_date_predicate(date_ranges, "date", "first_date", "last_date")
        )
        history = materialize(
            semi_join(actions_in_range, incoming, "session_id"), "session-history"
        )
        merged = history.unionByName(find_new_rows(incoming, history))
        self._upsert(self._summaries(merged), incoming)

    @staticmethod
    def _summaries(actions: DataFrame) -> DataFrame:
        return session_summary(actions).join(
            _get_session_date_ranges(actions), "session_id"
        )


class UserTable(_ChangeTrackedTable):
    """A table of each user's latest profile. Updates replace whole rows and never merge fields."""

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schemas.schema(
            schemas.USERS,
            schemas.LINE_KEY,
            delivered_at=schemas.TIMESTAMP_NTZ,
            change=schemas.TEXT,
        )
        super().__init__(KeyedTable(spark, path, table_schema, ["user_id"]))

    def initialize(self, users: DataFrame) -> None:
        """Load a user export unless already initialized, keeping the row that sorts first per user."""
        sort_order = [asc_nulls_last(name) for name in schemas.USERS.names]
        self._fill(
            top_per_group(users.filter(has("user_id")), ["user_id"], sort_order, 1)
        )

    def apply(self, incoming: DataFrame) -> None:
        """Upsert the latest record for each user in ``incoming``.

        Existing and incoming rows are ranked by delivery time, so files can be applied in any order.
        """
        incoming = materialize(incoming.filter(has("user_id")), "delivered-users")
        existing = self._table.lookup(incoming).drop("change")
        latest_first = [desc("delivered_at"), desc("file_name"), desc("line_no")]
        latest = top_per_group(
            incoming.unionByName(existing), ["user_id"], latest_first, 1
        )
        self._upsert(latest, incoming)


class UserTotalsTable:
    """Per-user totals and the late-arriving events that have been merged into them.

    New events are appended first. The totals are then upserted and labelled with the last event
    version they include. If a run stops between the two writes, the next run completes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = KeyedTable(
            spark, f"{path}/totals", schemas.USER_TOTALS, ["user_id"]
        )
        self._late_events = AppendTable(
            spark, f"{path}/late_events", _DAILY_EVENTS_SCHEMA, ["day"]
        )

    def initialize(self, events: DataFrame) -> None:
        """Compute totals from the full event log, unless the table is already initialized."""
        if not self._totals.newest():
            self._totals.replace(aggregate_user_totals(events))

    def read(self) -> DataFrame:
        """Return each user's current totals and tier."""
        return assign_user_tiers(self._totals.read())

    def apply(self, events: DataFrame, incoming: DataFrame) -> DataFrame:
        """Merge new incoming events into the totals and return each affected user's old and new tier.

        ``events`` is the baseline log for the totals and must be the same in every call.
        """
        self.initialize(events)
        incoming = with_day(incoming.filter(has("user_id"))).select(
            *_DAILY_EVENTS_SCHEMA.names
        )
        incoming = materialize(incoming, "delivered-events")
        existing = (
            with_day(events)
            .select(*incoming.columns)
            .unionByName(self._late_events.read())
        )
        existing_in_range = existing.filter(build_date_predicate(incoming, "day"))
        self._late_events.append(find_new_rows(incoming, existing_in_range))

        last_merged = self._last_folded()
        pending_versions = [
            version
            for version in self._late_events.versions()
            if version.number > last_merged
        ]
        new_events = self._late_events.rows_of(*pending_versions)
        deltas = aggregate_user_totals(new_events, (), count("*").alias("new_events"))
        old_totals = self._totals.lookup(new_events)
        sums = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        new_totals = union_all([old_totals, deltas]).groupBy("user_id").agg(*sums)
        totals_version = self._totals.upsert(
            new_totals, label=str(pending_versions[-1].number)
        )

        old_levels = assign_user_tiers(old_totals).select(
            "user_id", col("user_level").alias("old_level")
        )
        return (
            assign_user_tiers(self._totals.rows_of(totals_version))
            .withColumnRenamed("user_level", "new_level")
            .join(deltas.select("user_id", "new_events"), "user_id")
            .join(old_levels, "user_id", "left")
            .select("user_id", "new_events", *_TOTAL_COLUMNS, "old_level", "new_level")
        )

    def _last_folded(self) -> int:
        last_upsert = self._totals.newest("upsert")
        return int(last_upsert.label) if last_upsert else 0
