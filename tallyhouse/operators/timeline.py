"""As-of (point-in-time) lookups over keyed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.operators.windows import with_running_max
from tallyhouse.session import checkpoint

SHORT_TIMELINE_SETTING = "spark.tallyhouse.shortTimelineEvents"
DEFAULT_SHORT_TIMELINE = 256


class Timeline:
    """Per-key event history for looking up the maximum ``value`` at or before a given time.

    This avoids the fan-out of a range join, which would pair each row with every event for its
    key. For keys with few events, the events are collected into an array and joined, so the input
    rows need no shuffle when the events are small enough to broadcast. For keys with many events,
    rows and events are unioned, sorted and resolved with a running maximum.

    ``time`` and ``value`` are SQL expressions. Null keys and times never match.
    """

    def __init__(self, events: DataFrame, keys: Sequence[str], time: str, value: str):
        self._keys = list(keys)
        self._events = events.selectExpr(
            *keys, f"{time} AS _time", f"{value} AS _value"
        ).dropna(subset=[*keys, "_time"])
        limit = events.sparkSession.conf.get(
            SHORT_TIMELINE_SETTING, str(DEFAULT_SHORT_TIMELINE)
        )
        self._long = find_hot_keys(self._events, keys, int(limit))

    def look_up(self, df: DataFrame, time: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the maximum value as of each row's ``time``, or null if none."""
        df = df.selectExpr("*", f"{time} AS _time")
        if not self._long.rows:
            result = self._from_arrays(df, self._events)
        else:
            is_hot = self._long.contain
            regular_df = self._from_arrays(
                df.filter(~is_hot), self._events.filter(~is_hot)
            )
            hot_df = self._from_sorted_union(
                df.filter(is_hot), self._events.filter(is_hot)
            )
            result = regular_df.unionByName(hot_df)
        return result.selectExpr(
            "* EXCEPT (_time, _answer)", f"_answer AS {output_col}"
        )

    def _from_arrays(self, df: DataFrame, events: DataFrame) -> DataFrame:
        event_arrays = events.groupBy(*self._keys).agg(
            expr("collect_list(struct(_time AS time, _value AS value)) AS _events")
        )
        as_of_value = (
            "array_max(filter(_events, event -> event.time <= _time).value) AS _answer"
        )
        joined = lookup_join(df, event_arrays, self._keys, "left")
        return joined.selectExpr("* EXCEPT (_events)", as_of_value)

    def _from_sorted_union(self, df: DataFrame, events: DataFrame) -> DataFrame:
        events = events.groupBy(*self._keys, "_time").agg(expr("max(_value) AS _value"))
        unioned = df.selectExpr("*", "true AS _is_row").unionByName(
            events.selectExpr("*", "false AS _is_row"), allowMissingColumns=True
        )
        order = ["_time", "_is_row"]
        result = with_running_max(
            checkpoint(unioned), self._keys, order, "_answer", col("_value")
        )
        return result.filter("_is_row").drop("_value", "_is_row")
