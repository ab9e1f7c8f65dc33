"""Tagging creatives continuously as new text files arrive.

Each micro-batch of new creatives is tagged with the static text rule sheet by
the same batch plan as ``tag_texts`` (broadcast rule join, per-creative
aggregation); a creative arrives in exactly one file, so its tags are complete
within its batch. ``foreachBatch`` writes each batch's tags under a folder
named by the batch id with overwrite, so a batch replayed after a restart
replaces its own output: files are neither lost (the source offsets live in the
checkpoint) nor tagged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from campaignkit.operators import text_tagging


def start_tagging_stream(creatives: DataFrame, text_rules: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start tagging a streaming DataFrame of (creative_path, text) rows."""

    def tag_batch(batch: DataFrame, batch_id: int) -> None:
        tags = text_tagging.tag_texts(batch.select("creative_path", "text"), text_rules)
        tags.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = creatives.writeStream.foreachBatch(tag_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_tags(spark: SparkSession, sink: str) -> DataFrame:
    """All tags written so far. Columns: creative_path, HYBRIS_ID,
    Main_Model, All_Models."""
    return spark.read.parquet(sink).select("creative_path", "HYBRIS_ID", "Main_Model", "All_Models")
