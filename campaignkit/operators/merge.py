"""Keyed merges of export batches into the warehouse tables.

Parquet has no MERGE statement, so a merge is expressed with joins: target rows
are left-joined to the batch reduced to one row per key (with a match marker,
so "matched with NULL values" differs from "not matched"), and batch rows of
unknown keys are found with an anti join and appended by column name. A batch
with two different rows for one matched key is ambiguous and fails the job.

All merges are pure DataFrame -> DataFrame transforms; writing the result to a
new location is left to the publishing jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit import schema

TEMPORARY_SOURCE = "temporary"
INTERACTIONS_SOURCE = "interactions"


def known_keys(target: DataFrame, key: str = schema.KEY) -> DataFrame:
    """The distinct keys of a target table, as the build side of the anti join
    that finds new batch rows. Reducing them first (map-side, before the
    shuffle) keeps a key repeated on many target rows from landing in one
    task: adaptive skew handling cannot split the build side of an anti
    join."""
    return target.select(key).distinct()


def upsert(target: DataFrame, batch: DataFrame, updates: Mapping[str, str | Column], key: str = schema.KEY,
           insert: bool = True, insert_renames: Mapping[str, str] | None = None) -> DataFrame:
    """Update matched target rows and optionally insert unknown batch rows.

    ``updates`` maps a target column to a batch column name, or to a Column
    constant. Matched target rows take those values (a NULL batch value
    overwrites); every other target column stays. With ``insert``, batch rows
    whose key is in no target row are appended, bound by name after
    ``insert_renames`` (batch name -> target name); target columns the batch
    lacks are NULL, and columns the target lacks are added to it."""
    from_batch = {t: s for t, s in updates.items() if isinstance(s, str)}
    reduced = batch.groupBy(key).agg(
        F.count(F.lit(1)).alias("_batch_rows"),
        *[F.first(s).alias(f"_new_{t}") for t, s in from_batch.items()],
    ).withColumn("_matched", F.lit(True))
    joined = target.join(reduced, key, "left")
    ambiguous = F.col("_matched") & (F.col("_batch_rows") > 1)
    out = []
    for c in target.columns:
        if c == key:
            expr = F.when(ambiguous, F.raise_error(F.concat(F.lit("several batch rows update campaign "), F.col(key))))
            out.append(expr.otherwise(F.col(key)).alias(key))
        elif c in updates:
            new = F.col(f"_new_{c}") if c in from_batch else updates[c]
            out.append(F.when(F.col("_matched"), new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    updated = joined.select(out)
    if not insert:
        return updated
    renames = dict(insert_renames or {})
    fresh = batch.join(known_keys(target, key), key, "left_anti")
    fresh = fresh.select([F.col(c).alias(renames.get(c, c)) for c in fresh.columns])
    for c in fresh.columns:
        if c not in target.columns:  # a new column: rows from before have no value in it
            updated = updated.withColumn(c, F.lit(None).cast(fresh.schema[c].dataType))
    target = updated
    types = dict(target.dtypes)
    inserted = fresh.select([
        (F.col(c) if c in fresh.columns else F.lit(None)).cast(types[c]).alias(c) for c in target.columns
    ])
    return updated.unionByName(inserted)


def purge_temporary(detail: DataFrame) -> DataFrame:
    """Drop the rows another process marked temporary; NULL sources stay."""
    return detail.filter(~F.col("source").eqNullSafe(TEMPORARY_SOURCE))


def merge_detail(detail: DataFrame, batch: DataFrame) -> DataFrame:
    """Detail upsert: temporary rows are purged first; matched campaigns get
    the batch's date, Executed_Date, Campaign_End and Email_Title; unknown
    campaigns are inserted whole. Identical batch rows count once."""
    updates = {c: c for c in ("date", "Executed_Date", "Campaign_End", "Email_Title")}
    return upsert(purge_temporary(detail), batch.distinct(), updates)


def merge_bridge(models: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert-only: the batch's rows of campaigns the bridge has never seen,
    repeats included; known campaigns keep exactly their models."""
    fresh = batch.join(known_keys(models), schema.KEY, "left_anti")
    return models.unionByName(fresh.select(*models.columns))


def distinct_batch(batch: DataFrame) -> DataFrame:
    """Hub batch: the batch projected on the hub export columns, identical rows
    once."""
    return batch.select(*schema.HUB_COLUMNS).distinct()


def merge_hub(hub: DataFrame, batch: DataFrame) -> DataFrame:
    """Hub upsert from a deduplicated hub batch: matched campaigns get new
    dates and counters (the batch's Delivery_Success lands in Delivered);
    unknown campaigns are inserted."""
    updates = {c: c for c in ("date", "Executed_Date", "Campaign_End", "Targeted_Sent", "Opened_Displayed",
                              "Clicked", "Unsubscription")}
    updates["Delivered"] = "Delivery_Success"
    return upsert(hub, distinct_batch(batch), updates, insert_renames={"Delivery_Success": "Delivered"})


PERFORMANCE_OUTPUTS = ["Targeted_Sent", "Delivery_Success", "Opened_Displayed", "Clicked", "Clicked_Non_Unique",
                       "Delivery_Failed", "push_targeted_sent_event"]


def merge_performance(performance: DataFrame, funnel: DataFrame) -> DataFrame:
    """Upsert of the seven funnel outputs by campaign key; funnel NULLs
    overwrite; two funnel rows for one key (a campaign listed under two
    channels) fail the job. Funnel rows without a key are left out.

    Keys of the funnel are unique, so one full outer join updates, inserts and
    finds repeated keys, and the funnel is computed once."""
    batch = (funnel.filter(F.col(schema.KEY).isNotNull()).groupBy(schema.KEY)
             .agg(F.count(F.lit(1)).alias("_batch_rows"), *[F.first(c).alias(f"_new_{c}") for c in PERFORMANCE_OUTPUTS]))
    joined = performance.join(batch, schema.KEY, "full")
    repeated = F.raise_error(F.concat(F.lit("several batch rows for campaign "), F.col(schema.KEY)))
    for c in PERFORMANCE_OUTPUTS:
        if c not in performance.columns:  # a new column: rows from before have no value in it
            joined = joined.withColumn(c, F.lit(None).cast(funnel.schema[c].dataType))
    columns = [*performance.columns, *(c for c in PERFORMANCE_OUTPUTS if c not in performance.columns)]
    types = dict(joined.dtypes)

    def merged(c: str) -> Column:
        if c == schema.KEY:
            return F.when(F.col("_batch_rows") > 1, repeated).otherwise(F.col(c)).alias(c)
        if c in PERFORMANCE_OUTPUTS:
            new = F.col(f"_new_{c}").cast(types[c])
            return F.when(F.col("_batch_rows").isNotNull(), new).otherwise(F.col(c)).alias(c)
        return F.col(c)

    return joined.select([merged(c) for c in columns])


def write_back_performance(detail: DataFrame, performance: DataFrame) -> DataFrame:
    """Copy the six performance counters onto every detail row whose campaign
    the performance table knows, and mark those rows as sourced from
    interactions. No row is inserted."""
    counters = PERFORMANCE_OUTPUTS[:-1]
    updates: dict[str, str | Column] = {c: c for c in counters}
    updates["source"] = F.lit(INTERACTIONS_SOURCE)
    return upsert(detail, performance.select(schema.KEY, *counters), updates, insert=False)
