"""SCD Type 2 history of each establishment's status, main activity and municipality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.changes.derived import IncrementalDerivedTable
from firmlake.changes.updates import (
    VERSION_COLUMNS,
    UPDATE_HEADER,
    is_removal,
    split_into_monthly_batches,
    read_updates,
)
from firmlake.functions.dates import time_bucket
from firmlake.operators.relate import count_by, lookup_join
from firmlake.operators.rows import deduplicate_by_key
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENT_KEY
from firmlake.sources.scratch import materialize
from firmlake.sources.tables import SILVER, STATE, Layout

TRACKED_COLUMNS = ("st_cadastral", "cod_cnaes", "cod_municipio")
HOUR_KEY = (*ESTABLISHMENT_KEY, "hour")
TRANSITION_COLUMNS = (*ESTABLISHMENT_KEY, "changed_at", "state")

# Roughly the hours in a year: even with hourly summaries, a task may sort this many rows for one establishment.
MAX_UNSPLIT_LOG_EVENTS = 10_000


class StatusHistory:
    """Persisted version history of ``TRACKED_COLUMNS``. Late updates correct the validity periods."""

    def __init__(self, spark: SparkSession, layout: Layout) -> None:
        paths = (layout.path(layer, "status_history") for layer in (SILVER, STATE))
        self._table = IncrementalDerivedTable(
            spark, *paths, ESTABLISHMENT_KEY, versions
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of raw updates, including invalid ones."""
        state = F.when(~is_removal(), F.struct(*TRACKED_COLUMNS))
        self._table.apply(
            updates.select(*ESTABLISHMENT_KEY, *VERSION_COLUMNS, state.alias("state"))
        )

    def rows(self) -> DataFrame:
        """Return one row per version."""
        return self._table.rows()


def versions(
    events: DataFrame, longest_whole_log: int = MAX_UNSPLIT_LOG_EVENTS
) -> DataFrame:
    """Build numbered versions from state events (null state for a removal), each valid until the next transition.

    A transition is an event whose state differs from the previous one. Each establishment's events are sorted in one
    task (one shuffle). Skewed keys with more than ``longest_whole_log`` events are split by hour (five shuffles).
    """
    event_counts = count_by(events, ESTABLISHMENT_KEY, "events")
    # Materialize the hot keys so the planner knows they are few and can split the events without a shuffle.
    hot_keys = materialize(
        event_counts.filter(F.col("events") > longest_whole_log).drop("events")
    )
    regular, skewed = (
        lookup_join(events, hot_keys, ESTABLISHMENT_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    transitions = _build_versions_single_pass(regular).unionByName(
        _build_versions_by_hour(skewed)
    )
    return transitions.filter(F.col("state").isNotNull()).select(
        *ESTABLISHMENT_KEY,
        F.col("version_no").cast("int"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the event with the highest ``update_id`` per establishment and timestamp, dropping null timestamps."""
    timestamped = events.filter(F.col("changed_at").isNotNull())
    return deduplicate_by_key(
        timestamped, [*ESTABLISHMENT_KEY, "changed_at"], ["update_id"], greatest=True
    )


def _build_versions_single_pass(events: DataFrame) -> DataFrame:
    """Return numbered transitions with end times. Deduplication and the windows share one shuffle and sort."""
    window = Window.partitionBy(*ESTABLISHMENT_KEY).orderBy("changed_at")
    deduped = _deduplicate_events(events.repartition(*ESTABLISHMENT_KEY))
    transitions = deduped.withColumn(
        "same", F.lag("state").over(window).eqNullSafe(F.col("state"))
    ).filter("NOT same")
    return transitions.select(
        *TRANSITION_COLUMNS,
        F.count("state").over(window).alias("version_no"),
        F.lead("changed_at").over(window).alias("valid_to"),
    )


def _build_versions_by_hour(events: DataFrame) -> DataFrame:
    """Return numbered transitions with end times, using hourly summaries so no task sorts a key's entire log."""
    candidates = _find_hourly_transition_candidates(
        _deduplicate_events(events).withColumn("hour", time_bucket("changed_at", 3600))
    )
    transitions = lookup_join(
        candidates, _link_hourly_summaries(candidates), HOUR_KEY
    ).filter("starts_with_turn OR NOT opens_hour")
    return transitions.select(
        *TRANSITION_COLUMNS,
        (F.col("versions_at_start") + F.col("versions_since_start")).alias(
            "version_no"
        ),
        F.coalesce("next_turn", "turn_after_hour").alias("valid_to"),
    )


def _find_hourly_transition_candidates(events: DataFrame) -> DataFrame:
    """Return each hour's first event, which may or may not be a transition, and the transitions after it."""
    window = Window.partitionBy(*HOUR_KEY).orderBy("changed_at")
    flagged = events.withColumns(
        {
            "opens_hour": F.row_number().over(window) == 1,
            "same": F.lag("state").over(window).eqNullSafe(F.col("state")),
        }
    )
    return flagged.filter("opens_hour OR NOT same").withColumns(
        {
            "next_turn": F.lead("changed_at").over(window),
            "versions_since_start": F.count(
                F.when(~F.col("opens_hour"), F.col("state"))
            ).over(window),
        }
    )


def _link_hourly_summaries(candidates: DataFrame) -> DataFrame:
    """Return one summary row per establishment and hour that contains a transition.

    Each row holds whether the hour's first event is a transition, the version count as of that event, and the time
    of the first transition after the hour.
    """
    summaries = candidates.groupBy(*HOUR_KEY).agg(
        F.min(F.struct("changed_at", "state")).alias("first"),
        F.max_by("state", "changed_at").alias("last_state"),
        F.min("next_turn").alias("first_inner_turn"),
        F.max("versions_since_start").alias("inner_versions"),
    )
    window = Window.partitionBy(*ESTABLISHMENT_KEY).orderBy("hour")
    is_unchanged = F.lag("last_state").over(window).eqNullSafe(F.col("first.state"))
    starts_with_transition = F.col("starts_with_turn")
    inner_versions = F.col("inner_versions")
    first_transition = F.when(
        starts_with_transition, F.col("first.changed_at")
    ).otherwise(F.col("first_inner_turn"))
    new_version_count = inner_versions + (
        starts_with_transition & F.col("first.state").isNotNull()
    ).cast("long")
    transition_hours = summaries.withColumn("starts_with_turn", ~is_unchanged).filter(
        first_transition.isNotNull()
    )
    return transition_hours.select(
        *HOUR_KEY,
        starts_with_transition,
        (F.sum(new_version_count).over(window) - inner_versions).alias(
            "versions_at_start"
        ),
        F.lead(first_transition).over(window).alias("turn_after_hour"),
    )


def establishment_status_history(
    spark: SparkSession, extract_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the history from the update log month by month and return the stored versions."""
    history = StatusHistory(spark, Layout.at(spark, root))
    update_log = read_updates(Extract(spark, extract_dir)).select(
        *UPDATE_HEADER, *ESTABLISHMENT_KEY, *TRACKED_COLUMNS
    )
    for updates in split_into_monthly_batches(update_log).values():
        history.apply(updates)
    return history.rows()
