"""Cleaning of the raw campaign summary report.

The raw report has one row per report line, every value a string, plus the
columns that give report order (file, then position in the file). Cleaning
removes test sends, keeps the last line per campaign key, and then types and
normalises the kept rows. Rows are deduplicated *before* counters and dates
are parsed, so a malformed value fails the job only when it sits in a row the
job keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit import schema
from campaignkit.functions import columns as C

ORDER_COLUMNS = ("report_file", "line_no")


def sanitize_columns(raw: DataFrame) -> DataFrame:
    """Rename raw report columns (lower-cased header names) to their headers
    with spaces and '/' replaced by '_'. Unknown columns pass through."""
    rename = dict(zip(schema.RAW_REPORT_COLUMNS, schema.REPORT_COLUMNS))
    return raw.select([F.col(c).alias(rename.get(c, c)) for c in raw.columns])


def recode_market(df: DataFrame, mapping: dict[str, str] | None = None, column: str = "Market_Area") -> DataFrame:
    """Market names to two-letter codes; other values unchanged."""
    return df.withColumn(column, C.recode_market(column, mapping))


def strip_float_suffixes(df: DataFrame) -> DataFrame:
    """Drop the '.0' that spreadsheet exports append to dates and ids, and the
    leading zeros of all-digit ids."""
    out = {c: C.strip_float_suffix(c) for c in schema.DATE_TEXT_COLUMNS}
    out.update({c: C.strip_id(c) for c in schema.ID_COLUMNS})
    return df.withColumns(out)


def parse_counters(df: DataFrame) -> DataFrame:
    """The six report counters as bigint (commas removed, NULL as 0)."""
    return df.withColumns({c: C.parse_counter(c, c) for c in schema.COUNTER_COLUMNS})


def clean_titles(df: DataFrame, column: str = "Email_Title") -> DataFrame:
    """Mask '|…|' personalisation placeholders, then strip QC markers."""
    return df.withColumn(column, C.strip_qc_marker(C.mask_title_placeholder(column)))


def drop_test_campaigns(df: DataFrame, keywords: Sequence[str] = tuple(schema.TEST_KEYWORDS),
                        name: str = "Campaign") -> DataFrame:
    """Remove campaigns whose lower-cased name contains a test keyword, and
    campaigns without a name."""
    return df.filter(F.col(name).isNotNull() & ~C.contains_any(name, list(keywords)))


def post_purchase_flag(keywords: Sequence[str] = tuple(schema.POST_PURCHASE_KEYWORDS), name: str = "Campaign",
                       event: str = "Marketing_event", kind: str = "Marketing_type"):
    """1 for a post-purchase campaign (name keyword, on-boarding event or
    on-boarding type), else 0."""
    cond = (C.contains_any(name, list(keywords)) | (F.col(event) == schema.POST_PURCHASE_EVENT)
            | (F.col(kind) == schema.POST_PURCHASE_TYPE))
    return F.when(cond, 1).otherwise(0).cast("int")


def flag_post_purchase(df: DataFrame, keywords: Sequence[str] = tuple(schema.POST_PURCHASE_KEYWORDS)) -> DataFrame:
    return df.withColumn("PPC", post_purchase_flag(keywords))


def override_event(df: DataFrame) -> DataFrame:
    """Post-purchase campaigns get the marketing event 'On Boarding'."""
    return df.withColumn(
        "Marketing_event",
        F.when(F.col("PPC") == 1, F.lit(schema.POST_PURCHASE_EVENT)).otherwise(F.col("Marketing_event")),
    )


def with_campaign_key(df: DataFrame, id_column: str = "Campaign_Id") -> DataFrame:
    """Add HYBRIS_ID from the cleaned campaign id; rows without an id are
    dropped."""
    return df.withColumn(schema.KEY, C.campaign_key(C.strip_id(id_column))).filter(F.col(schema.KEY).isNotNull())


def keep_last(df: DataFrame, key: str = schema.KEY, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per key: the last in report order.

    An aggregate with ``max_by`` instead of a window: each task first reduces
    its rows to one per key, so a key repeated on a third of the lines costs
    one row per task in the shuffle, not all of its lines in one partition."""
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(c) for c in order])
    kept = df.groupBy(key).agg(F.max_by(packed, ordering).alias("_row"))
    return kept.select(*[F.col("_row").getField(c).alias(c) for c in others], F.col(key))


def clean_report(raw: DataFrame, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Raw report rows -> one typed row per campaign.

    Output: the report columns (renamed, markets coded, dates and ids without
    '.0', counters as bigint, titles cleaned, post-purchase event override),
    then HYBRIS_ID, date, Test (always 0, tests are gone) and PPC. The order
    columns are not output; columns beyond the known report columns pass
    through after the known ones."""
    df = sanitize_columns(raw)
    df = drop_test_campaigns(df)
    df = with_campaign_key(df)
    df = keep_last(df, schema.KEY, order)
    df = recode_market(df)
    df = strip_float_suffixes(df)
    df = parse_counters(df)
    df = clean_titles(df)
    df = df.withColumn("PPC", post_purchase_flag())
    df = override_event(df)
    df = df.withColumns({"date": C.parse_executed_date("Executed_Date"), "Test": F.lit(0).cast("int")})
    extra = [c for c in df.columns
             if c not in schema.REPORT_COLUMNS and c not in (schema.KEY, "date", "Test", "PPC") and c not in order]
    return df.select(*schema.REPORT_COLUMNS, *extra, schema.KEY, "date", "Test", "PPC")
