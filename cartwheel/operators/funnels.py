"""Ordered event funnels over sessions.

A session reaches step 1 with any row of the first event type, and step k
with a row of the k-th type strictly after the first row that reached step
k - 1 (session order: event time, then event id).  Any product counts.  The
default steps are the shop's view -> cart -> purchase.

Steps are grouped minimums and maximums per session, so a long session is
reduced map-side instead of being held in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.derived import is_type
from cartwheel.operators.sessions import in_sessions, position

DEFAULT_STEPS = ["view", "add_to_cart", "purchase"]


def session_steps(events: DataFrame, steps: list[str] | None = None) -> DataFrame:
    """One row per session with flags ``reached_1`` .. ``reached_n``.

    One aggregation finds the first row of the first step and the last row of
    the last one.  Only steps between them need the session's rows again.
    """
    steps = steps or DEFAULT_STEPS
    n = len(steps)
    ev = in_sessions(events).select("session_id", "event_type", position().alias("pos"))
    of_step = lambda i: F.when(is_type("event_type", steps[i - 1]), F.col("pos"))
    result = ev.groupBy("session_id").agg(F.min(of_step(1)).alias("at_1"), F.max(of_step(n)).alias("last"))
    for i in range(2, n):
        begun = result.where(F.col(f"at_{i - 1}").isNotNull()).select("session_id", F.col(f"at_{i - 1}").alias("before"))
        reached = (ev.where(is_type("event_type", steps[i - 1])).join(begun, "session_id").where(F.col("pos") > F.col("before"))
                   .groupBy("session_id").agg(F.min("pos").alias(f"at_{i}")))
        result = result.join(reached, "session_id", "left")
    flags = [F.col(f"at_{i}").isNotNull().alias(f"reached_{i}") for i in range(1, n)]
    last = F.col("last") > F.col(f"at_{n - 1}") if n > 1 else F.col("at_1").isNotNull()
    return result.select("session_id", *flags, F.coalesce(last, F.lit(False)).alias(f"reached_{n}"))


def funnel_rows(steps_df: DataFrame, group: list[str] | None = None,
                steps: list[str] | None = None) -> DataFrame:
    """One row per group and step: sessions reaching the step, conversion
    from the previous step (1.0 on step 1 when any session reached it) and
    drop-off."""
    group = group or []
    steps = steps or DEFAULT_STEPS
    counts = steps_df.groupBy(*group).agg(
        *[F.count_if(F.col(f"reached_{i}")).alias(f"s{i}") for i in range(1, len(steps) + 1)])

    def conversion(i: int) -> Column:
        if i == 1:
            return F.when(F.col("s1") > 0, F.lit(1.0))
        prev = F.col(f"s{i - 1}")
        return F.when(prev > 0, F.col(f"s{i}") / prev)

    def drop_off(i: int) -> Column:
        return F.lit(0) if i == 1 else F.col(f"s{i - 1}") - F.col(f"s{i}")

    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name"),
                              F.col(f"s{i}").alias("sessions"),
                              conversion(i).cast("double").alias("conversion"),
                              drop_off(i).cast("bigint").alias("drop_off"))
                     for i, name in enumerate(steps, start=1)])
    return counts.select(*group, F.inline(rows))


def funnel(events: DataFrame, steps: list[str] | None = None) -> DataFrame:
    return funnel_rows(session_steps(events, steps), steps=steps)


def first_campaign(events: DataFrame) -> DataFrame:
    """Each session's campaign: the code on its first row in session order."""
    return (in_sessions(events).groupBy("session_id")
            .agg(F.min_by("campaign_code", position()).alias("campaign_code")))


def funnel_by(events: DataFrame, session_groups: DataFrame, column: str,
              steps: list[str] | None = None) -> DataFrame:
    """The funnel within each group; ``session_groups`` maps ``session_id``
    to ``column`` (sessions without a row fall in the null group)."""
    steps_df = session_steps(events, steps).join(session_groups.select("session_id", column),
                                                 "session_id", "left")
    return funnel_rows(steps_df, [column], steps)
