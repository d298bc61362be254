"""Assembling phrases into transcripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import format_speaker_line
from quotelens.operators.dialogs import PHRASE_ORDER, call_phrases, padded_phrases
from quotelens.operators.ordering import with_running_total

LINE_BREAK = "\n"


def ordered_lines(
    order_col: str = "phrase_time",
    speaker_col: str = "speakertype",
    text_col: str = "text",
) -> Column:
    """Aggregate a group's lines, sorted by ``order_col`` (nulls first), speaker and text.

    Duplicates are kept. Lines are sorted within the group because a shuffle doesn't preserve order.
    """
    line = format_speaker_line(speaker_col, text_col).alias("line")
    entry = F.when(
        F.isnotnull(speaker_col) & F.isnotnull(text_col),
        F.struct(order_col, speaker_col, line),
    )
    return F.sort_array(F.collect_list(entry))["line"]


def transcript(
    order_col: str = "phrase_time",
    speaker_col: str = "speakertype",
    text_col: str = "text",
) -> Column:
    """Aggregate a group's ordered lines into ``full_dialog_text``; '' if it has no lines."""
    lines = ordered_lines(order_col, speaker_col, text_col)
    return F.array_join(lines, LINE_BREAK).alias("full_dialog_text")


def line_width() -> Column:
    """Return the length of a phrase's transcript line in code points, including one line break."""
    return F.length(format_speaker_line("speakertype", "text")) + len(LINE_BREAK)


def call_transcripts(
    calls: DataFrame, phrases: DataFrame, keep_silent: bool = True
) -> DataFrame:
    """Return ``dialog_id, full_dialog_text`` for the given calls.

    A call with no phrase text gets '' if ``keep_silent`` is set and is dropped otherwise.
    A transcript is one value and must fit in one task; ``transcript_parts`` has no such limit.
    """
    df = padded_phrases(calls, phrases) if keep_silent else call_phrases(calls, phrases)
    return df.groupBy("dialog_id").agg(transcript())


def conversation_log_transcripts(
    utterances: DataFrame, key: str, order_col: str, speaker_col: str, text_col: str
) -> DataFrame:
    """Build ``dialog_id, full_dialog_text, n_lines`` from a conversation log's given columns."""
    n_lines = F.count_if(F.isnotnull(speaker_col) & F.isnotnull(text_col)).alias(
        "n_lines"
    )
    conversations = utterances.groupBy(F.col(key).alias("dialog_id"))
    return conversations.agg(transcript(order_col, speaker_col, text_col), n_lines)


def dated_transcripts(lines: DataFrame) -> DataFrame:
    """Build transcripts from spoken lines, with the line count and first and last load times."""
    return lines.groupBy("dialog_id").agg(
        transcript(),
        F.count("*").alias("n_lines"),
        F.min("loadedat").alias("first_loadedat"),
        F.max("loadedat").alias("last_loadedat"),
    )


def transcript_parts(lines: DataFrame, chunk_size: int) -> DataFrame:
    """Build transcripts of any length in chunks of about ``chunk_size``, split at line breaks.

    A chunk holds the lines that start within one range of ``chunk_size`` code points, so it exceeds
    that size by less than its last line. ``char_offset`` is its start in the full transcript, which
    can be rebuilt by joining the chunks in that order with line breaks.
    """
    width = F.coalesce(line_width(), F.lit(0)).alias("_width")
    line_widths = lines.select("dialog_id", *PHRASE_ORDER, width)
    line_offsets = with_running_total(
        line_widths, ["dialog_id"], PHRASE_ORDER, F.col("_width"), "_end"
    )
    start = F.col("_end") - F.col("_width")
    chunks = line_offsets.groupBy(
        "dialog_id", F.floor(start / chunk_size).alias("_stretch")
    ).agg(
        F.min(start).alias("char_offset"),
        transcript(),
        F.count_if(F.col("_width") > 0).alias("n_lines"),
    )
    # Keep an empty chunk only if it is the call's only chunk.
    return chunks.filter((F.col("n_lines") > 0) | (F.col("_stretch") == 0)).drop(
        "_stretch"
    )
