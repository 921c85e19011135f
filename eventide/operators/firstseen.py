"""First-seen detection: is a value new for its key at the time it appears?

A value is known for a login when the user's stored history holds it, or when
an earlier login of the user (in a given order) carried it.  Location and
device are tracked separately, never as a pair.  A null value is never in the
history, so it is known only after an earlier null.

Plan per tracked column: one aggregate of the earliest sighting of each
(user, value) -- history entries sort before every login -- and one join
back.  Both are hash-partitioned on (user, value), never on the user alone,
and the aggregate combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_key(from_history: bool, order: list[str]) -> Column:
    if from_history:
        return F.struct(F.lit(0).alias("_h"), *[F.lit(None).alias(c) for c in order])
    return F.struct(F.lit(1).alias("_h"), *[F.col(c) for c in order])


def mark_known(events: DataFrame, history: DataFrame | None, user: str,
               tracked: dict[str, tuple[str, str]], order: list[str]) -> DataFrame:
    """Adds one boolean per tracked column telling whether the value was known.

    ``tracked`` maps an event column to (history array column, output column).
    ``order`` lists the columns whose order defines "earlier"; it must be
    unique per user.
    """
    out = events
    for value_col, (hist_col, known_col) in tracked.items():
        seen = events.select(F.col(user), F.col(value_col),
                             _order_key(False, order).alias("_k"))
        if history is not None:
            stored = (history.select(F.col(user), F.explode(hist_col).alias(value_col))
                             .where(F.col(value_col).isNotNull())
                             .select(user, value_col, _order_key(True, order)
                                     .cast(seen.schema["_k"].dataType).alias("_k")))
            seen = seen.unionByName(stored)
        first = seen.groupBy(user, value_col).agg(F.min("_k").alias("_first"))
        e, f = out.alias("e"), first.alias("f")
        cond = (F.col("e." + user) == F.col("f." + user)) & \
            F.col("e." + value_col).eqNullSafe(F.col("f." + value_col))
        out = (e.join(f, cond, "left")
                .select("e.*", (_order_key(False, order) > F.col("f._first"))
                        .alias(known_col)))
    return out


def determination(known_location: Column, known_device: Column) -> Column:
    """The alert label of a login.

    The two single-unknown labels are kept as the original alerting service
    emits them: a known location with a new device reads UNKNOWN_LOCATION.
    """
    return (F.when(known_location & known_device, F.lit("PASSED"))
             .when(~known_location & ~known_device, F.lit("UNKNOWN_LOCATION_AND_DEVICE"))
             .when(known_location, F.lit("UNKNOWN_LOCATION"))
             .otherwise(F.lit("UNKNOWN_DEVICE")))
