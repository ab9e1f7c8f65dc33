"""History of a table as rows with the time for which they held, instead of a
full copy per date.

A history has the table's columns, ``copies`` (how often the row was there) and
the dates ``valid_from`` (null: since before the first date) and ``valid_to``
(null: still), both yyyyMMdd. A row that never changes is there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = ["copies", "valid_from", "valid_to"]


def begin_history(state: DataFrame) -> DataFrame:
    """History of a table whose first state has no date."""
    nothing = F.lit(None).cast("string")
    return state.groupBy(*state.columns).agg(F.count(F.lit(1)).alias("copies")).select("*", nothing.alias("valid_from"), nothing.alias("valid_to"))


def record_state(history: DataFrame, state: DataFrame, date: str) -> DataFrame:
    """``history`` with the table's ``state`` as of ``date`` (yyyyMMdd), which
    must be later than the dates before it. Recording a state again changes
    nothing. Rows are compared by grouping, where nulls are equal. Write the
    result before recording the next state."""
    columns = state.columns
    now = state.groupBy(*columns).agg(F.count(F.lit(1)).alias("now"))
    held = history.where("valid_to is null").select(*columns, F.col("copies").alias("before"), F.col("valid_from").alias("since"))
    both = held.unionByName(now, allowMissingColumns=True).groupBy(*columns).agg(*(F.max(c).alias(c) for c in ("before", "since", "now")))
    same = F.col("before").eqNullSafe(F.col("now"))
    period = lambda copies, start, end: F.struct(copies.alias("copies"), start.cast("string").alias("valid_from"), end.cast("string").alias("valid_to"))
    old = F.when(F.col("before").isNotNull(), period(F.col("before"), F.col("since"), F.when(~same, F.lit(date))))
    new = F.when(F.col("now").isNotNull() & ~same, period(F.col("now"), F.lit(date), F.lit(None)))
    return (history.where("valid_to is not null").select(*columns, *PERIOD)
            .unionByName(both.select(*columns, F.explode(F.array_compact(F.array(old, new))).alias("period")).select(*columns, "period.*")))


def as_of(history: DataFrame, date: str | None) -> DataFrame:
    """The table as it was on ``date`` (yyyyMMdd); None stands for the time
    before the first date."""
    held = F.col("valid_from").isNull()
    if date is not None:
        held = (held | (F.col("valid_from") <= date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))
    rows = history.where(held).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.drop(*PERIOD, "copy")
