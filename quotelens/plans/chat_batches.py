"""Prepare chat requests for a batch inference service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.prompts import chat_request
from quotelens.inference.calls import BATCH_SIZE
from quotelens.operators.ordering import with_row_number
from quotelens.operators.prompts import with_prompt
from quotelens.operators.transcripts import call_transcripts
from quotelens.sources.sinks import write_parquet

REQUESTS = "dialog_id bigint, batch_no bigint, prompt_chars bigint, request string"


def write_request_batches(
    calls: DataFrame,
    phrases: DataFrame,
    template: str,
    model_name: str,
    output_path: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write one request per call to a new directory, one file per ``batch_no``, sorted by ID.

    Row numbers are computed on the IDs alone, and prompts are rendered after the last shuffle, so
    the template text is never shuffled.
    """
    numbered_ids = with_row_number(
        calls.select("dialog_id"), [], ["dialog_id"], "position"
    )
    batch_no = F.floor((F.col("position") - 1) / batch_size).alias("batch_no")
    batch_assignments = numbered_ids.select("dialog_id", batch_no)
    batched_df = call_transcripts(calls, phrases).join(batch_assignments, "dialog_id")
    sorted_df = batched_df.repartition("batch_no").sortWithinPartitions(
        "batch_no", "dialog_id"
    )
    requests = with_prompt(sorted_df, template).select(
        "dialog_id",
        "batch_no",
        "prompt_chars",
        chat_request(F.col("prompt"), model_name).alias("request"),
    )
    return write_parquet(requests, output_path, ["batch_no"])
