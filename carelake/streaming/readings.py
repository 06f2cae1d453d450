"""Streaming join of the observation and encounter feeds, regardless of which side arrives first.

Spark's stream-stream join would keep a week of observations in state, with all observations for an encounter
in one partition. Since an id identifies a single encounter, a reading can be finalized once that encounter arrives.
Only readings that arrive before their encounter are buffered, and each micro-batch is a regular batch join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.dates import MICROS_PER_HOUR, utc_month_label
from carelake.operators.frames import known, union_by_name
from carelake.operators.skew import lookup_join
from carelake.sources.lake import Batch, LakeTable
from carelake.streaming.feeds import start

MATCH_WINDOW_MICROS = 168 * MICROS_PER_HOUR

_READING_COLUMNS = ("encounter", "patient", "observed_at", "code", "value_text")
_ENCOUNTER_COLUMNS = ("encounter_class", "organization")


class ReadingEncounterJoin:
    """Join observations to the encounters they reference, setting ``matched`` if they arrived within a week of each other.

    Either feed may be out of order. A reading expires as unmatched once the encounter feed is ``max_lateness_hours``
    past its match window. An even later encounter still corrects the result, at the cost of rejoining all expired readings.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, max_lateness_hours: int = 24
    ):
        self._folder = base_dir
        self._patience = MATCH_WINDOW_MICROS + max_lateness_hours * MICROS_PER_HOUR
        self._visits = LakeTable(
            spark, f"{base_dir}/encounters", partition_by="landed_month"
        )
        self._readings = LakeTable(spark, f"{base_dir}/readings", partition_by="state")

    def follow(
        self,
        observations: DataFrame,
        encounters: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming join of both feeds."""
        readings_df = known(observations, "encounter").select(
            *_READING_COLUMNS, "received_at"
        )
        encounters_df = encounters.select("id", *_ENCOUNTER_COLUMNS, "received_at")
        return start(
            union_by_name([readings_df, encounters_df]),
            self._join,
            self._folder,
            trigger_interval,
        )

    def close(self) -> None:
        """Mark all pending readings as unmatched. Call this after both feeds have ended."""
        self._readings.replace_partitions(
            self.waiting().withColumn("state", F.lit("given_up")), ["waiting"]
        )

    def settled(self) -> DataFrame:
        """Return the join results so far. Matched rows are final."""
        return self._readings.read(partitions=["settled", "given_up"]).select(
            *_READING_COLUMNS, "matched", *_ENCOUNTER_COLUMNS
        )

    def waiting(self) -> DataFrame:
        return self._readings.read(partitions=["waiting"])

    def _join(self, batch_df: DataFrame, batch: Batch) -> None:
        is_encounter = F.isnotnull("id")
        received_micros = F.unix_micros("received_at")

        def collect_months(offset_micros: int) -> Column:
            return F.collect_set(
                utc_month_label(F.timestamp_micros(received_micros + offset_micros))
            )

        months, min_encounter_micros, max_encounter_micros = batch_df.agg(
            F.array_union(
                collect_months(-MATCH_WINDOW_MICROS),
                collect_months(MATCH_WINDOW_MICROS),
            ),
            F.min(F.when(is_encounter, received_micros)),
            F.max(F.when(is_encounter, received_micros)),
        ).first()
        new_encounters_df = batch_df.where(is_encounter).select(
            F.col("id").alias("encounter"),
            *_ENCOUNTER_COLUMNS,
            received_micros.alias("visit_landed"),
            utc_month_label("received_at").alias("landed_month"),
        )
        self._visits.append(new_encounters_df.hint("rebalance", "landed_month"), batch)
        encounters_df = (
            self._visits.read(partitions=months).drop("landed_month").distinct()
        )

        states_to_rejoin = self._states_to_reopen(min_encounter_micros)
        new_readings_df = batch_df.where(~is_encounter).withColumn(
            "state", F.lit("waiting")
        )
        pending_df = union_by_name(
            [
                new_readings_df,
                *(
                    [self._readings.read(partitions=states_to_rejoin)]
                    if states_to_rejoin
                    else []
                ),
            ]
        )
        is_matched = (
            F.abs(F.col("visit_landed") - received_micros) <= MATCH_WINDOW_MICROS
        )
        is_expired = received_micros + self._patience < F.lit(max_encounter_micros)
        state = (
            F.when(F.isnotnull("visit_landed"), "settled")
            .when(is_expired, "given_up")
            .otherwise(F.col("state"))
        )
        joined_df = lookup_join(
            pending_df.select(*_READING_COLUMNS, "received_at", "state"),
            encounters_df,
            ["encounter"],
        ).select(
            *_READING_COLUMNS,
            "received_at",
            F.coalesce(is_matched, F.lit(False)).alias("matched"),
            *(
                F.when(is_matched, F.col(name)).alias(name)
                for name in _ENCOUNTER_COLUMNS
            ),
            state.alias("state"),
        )
        # Append finalized rows and overwrite pending ones in a single commit, so a reading is never in both states.
        self._readings.replace_partitions(joined_df, states_to_rejoin, batch)

    def _states_to_reopen(self, min_encounter_micros: int | None) -> list[str]:
        """Return the partitions to rejoin: ``waiting``, plus ``given_up`` if a new encounter is old enough to match a row in it."""
        if not self._readings.exists():
            return []
        window_start = F.timestamp_micros(
            F.lit(min_encounter_micros).cast("long") - MATCH_WINDOW_MICROS
        )
        candidates_df = self._readings.read(partitions=["given_up"]).where(
            F.col("received_at") >= window_start
        )
        return ["waiting"] if candidates_df.isEmpty() else ["waiting", "given_up"]
