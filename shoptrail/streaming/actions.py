"""Streaming jobs over the action log.

Each job persists a micro-batch's changes first, then derives downstream results from the table
state before and after that write. A batch replayed after a restart therefore sees the same inputs.
"""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.functions.predicates import has
from shoptrail.operators import categories, paths, sessions, visits
from shoptrail.operators.cleaning import clean_actions
from shoptrail.operators.combining import semi_join, upsert_result
from shoptrail.operators.ordering import collect_time_buckets
from shoptrail.operators.shaping import union_all
from shoptrail.sources.stores import KeyedTable, Version
from shoptrail.streaming.base import StreamJob, batch_label, upsert_changes


class DailyTopCategories(StreamJob):
    """Maintains the top ten categories per day, re-ranking only the days that changed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        date_schema = schemas.schema(date=schemas.DATE)
        counts_schema = schemas.schema(
            date_schema, schemas.POPULARITY, category_id=schemas.TEXT
        )
        ranking_schema = schemas.schema(date_schema, schemas.CATEGORY_RANKING)
        self._counts = self._keyed_table("counts", counts_schema, "date", "category_id")
        self._ranking = self._keyed_table("ranking", ranking_schema, "date")

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        counts = categories.category_counts(
            clean_actions(raw).filter(has("date")), by=["date"]
        )
        return {"counts": upsert_changes(counts, self._counts, then=self._rank)}

    def result(self) -> DataFrame:
        return self._ranking.read()

    def _rank(self, version: Version) -> None:
        counts = self._counts.lookup(self._counts.rows_of(version))
        self._ranking.upsert(
            categories.top_categories(counts, by=["date"]), version.label
        )


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", lit(sign))


class _SessionAggregateJob(StreamJob):
    """Maintains totals summed over sessions, where late data can change a session's contribution.

    The stream maintains small partial aggregates per session. For each session affected by a
    batch, the old contribution is retracted from the totals and the new one is added.
    """

    PART_KEY: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, path: str, totals_schema: StructType, *keys: str
    ):
        super().__init__(spark, path)
        self._totals = self._keyed_table("totals", totals_schema, *keys)

    @abstractmethod
    def _parts(self, actions: DataFrame) -> DataFrame:
        """Return a streaming aggregate with one row per ``PART_KEY``."""

    @abstractmethod
    def _shares(self, partials: DataFrame) -> DataFrame:
        """Compute what the sessions in ``partials`` contribute to the totals, per ``sign``."""

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        partials = self._parts(clean_actions(raw))
        table = self._keyed_table(
            "parts", schemas.schema(partials.schema), *self.PART_KEY
        )
        return {
            "parts": upsert_changes(partials, table, then=partial(self._adjust, table))
        }

    def _adjust(self, partials_table: KeyedTable, version: Version) -> None:
        updates = partials_table.rows_of(version)
        before = partials_table.lookup(updates, before=version)
        after = upsert_result(before, updates, partials_table.keys)
        contributions = self._shares(
            union_all([_with_sign(before, -1), _with_sign(after, 1)])
        )
        signed_rows = union_all([_with_sign(self._totals.read(), 1), contributions])
        counters = (
            name for name in self._totals.schema.names if name not in self._totals.keys
        )
        sums = (F.sum(col("sign") * col(name)).alias(name) for name in counters)
        self._totals.replace(
            signed_rows.groupBy(*self._totals.keys).agg(*sums), version.label
        )


class SessionStats(_SessionAggregateJob):
    """Maintains session duration and depth counters for ``users``. Sessions never expire."""

    PART_KEY = ("session_id", "user_id", "page_block")

    def __init__(self, spark: SparkSession, path: str, users: DataFrame):
        super().__init__(spark, path, schemas.SESSION_STATS)
        self._users = users

    def result(self) -> DataFrame:
        counters = schemas.SESSION_STATS.names
        return (
            self._totals.read()
            .agg(*(F.sum(name).alias(name) for name in counters))
            .fillna(0)
        )

    def _parts(self, actions: DataFrame) -> DataFrame:
        # Pre-aggregate to avoid join skew: a hot user key is reduced to a few rows.
        valid_actions = actions.filter(has("session_id", "user_id"))
        partials = sessions.compute_partial_metrics(valid_actions, ["user_id"])
        return semi_join(partials, self._users, "user_id")

    def _shares(self, partials: DataFrame) -> DataFrame:
        metrics = sessions.finalize_session_metrics(
            sessions.merge_partial_metrics(partials, ["sign"]), ["sign"]
        )
        return sessions.session_stats(metrics, ["sign"])


class PageConversion(_SessionAggregateJob):
    """Maintains single-hop conversion along a flow, ordered by event time, not arrival time.

    State holds each session's distinct page visits per time bucket (``leg``), so a late row only
    re-sorts its own bucket. Duplicate rows count as one visit.
    """

    PART_KEY = ("session_id", "leg")

    def __init__(self, spark: SparkSession, path: str, flow: paths.Flow):
        counts_schema = StructType(
            [f for f in schemas.CONVERSION if f.name != "convert_rate"]
        )
        super().__init__(spark, path, counts_schema, "page_flow", "step")
        self._flow = flow

    def result(self) -> DataFrame:
        return paths.with_convert_rate(self._totals.read())

    def _parts(self, actions: DataFrame) -> DataFrame:
        hop_cols = paths.build_hop_summary_columns(
            col("steps.page_id"), paths.get_flow_hops(self._flow)
        )
        buckets = collect_time_buckets(
            paths.extract_page_visits(actions), paths.SESSION, paths.VISIT_ORDER
        )
        return buckets.select("session_id", "leg", *hop_cols)

    def _shares(self, partials: DataFrame) -> DataFrame:
        return paths.count_hop_sessions(
            partials, paths.build_hop_table(self.spark, self._flow), ["sign"]
        )


class GapSessions(StreamJob):
    """Sessionizes each user's actions into visits by inactivity gap. Late rows may merge visits.

    The stored visits are the only state: each batch's activity spans are merged into the visits
    of the affected users, and those users' rows are replaced.
    """

    COUNTS = ("action_count", "order_rows", "pay_rows")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = visits.INACTIVITY_GAP_SECONDS,
    ):
        super().__init__(spark, path)
        visits_schema = schemas.schema(
            user_id=schemas.LONG,
            start_time=schemas.TIMESTAMP,
            end_time=schemas.TIMESTAMP,
            **dict.fromkeys(self.COUNTS, schemas.LONG),
        )
        self._visits = self._keyed_table("visits", visits_schema, "user_id")
        self._pause = gap_seconds

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        return {"visits": clean_actions(raw).writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return self._visits.read()

    def _merge(self, actions: DataFrame, batch_id: int) -> None:
        new_spans = visits.aggregate_activity_spans(
            actions,
            "action_time",
            self._pause,
            (),
            count("*").alias("action_count"),
            count_if(size("order_product_ids") > 0).alias("order_rows"),
            count_if(size("pay_product_ids") > 0).alias("pay_rows"),
        )
        existing_visits = self._visits.lookup(actions)
        merged = (
            visits.assign_visit_numbers(
                union_all([existing_visits, new_spans]), self._pause
            )
            .groupBy("user_id", "visit_no")
            .agg(
                *visits.span_bounds(),
                *(F.sum(name).alias(name) for name in self.COUNTS),
            )
        )
        self._visits.upsert(merged, batch_label(batch_id))
