"""Pipeline from transcript lines to validated records, shared by the batch and streaming jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.inference.models import Model, get_call_policy
from quotelens.operators.joins import join_skewed
from quotelens.operators.prompts import prompt_from, with_prompt
from quotelens.operators.rules import RecordCheck, check_types, judge_replies
from quotelens.operators.salvage import repair_replies
from quotelens.operators.transcripts import transcript, transcript_parts

log = logging.getLogger(__name__)

# Columns stored for each model request, in addition to the dialog id.
ANSWER_SCHEMA = (
    "char_offset bigint, prompt_chars bigint, prompt_hash bigint, reply_id bigint, reply string, "
    "error_text string"
)


@dataclass(frozen=True)
class Extractor:
    """Extracts records using a prompt template, a model and a validation check.

    By default, each call's full transcript is sent as one prompt regardless of length; if the model
    rejects it, the call counts as failed. With ``part_chars``, longer transcripts are split at line
    boundaries, one prompt per part. No task then holds the full transcript, but a quote that spans
    two parts is lost.

    With ``salvage``, complete records are also recovered from the start of a malformed reply.
    """

    template: str
    model: Model
    check: RecordCheck = check_types
    part_chars: int | None = None
    salvage: bool = False

    def assemble(self, lines: DataFrame) -> DataFrame:
        """Assemble lines into transcripts, returning ``dialog_id, char_offset, full_dialog_text``."""
        if self.part_chars is None:
            transcripts = lines.groupBy("dialog_id").agg(transcript())
            return transcripts.withColumn("char_offset", F.lit(0).cast("bigint"))
        return transcript_parts(lines, self.part_chars).drop("n_lines")

    def ask(self, transcripts: DataFrame) -> DataFrame:
        """Run inference, replacing each transcript with the model's answer.

        The prompt's length and hash are kept so each answer can be traced to its exact prompt.
        """
        if n_tasks := get_call_policy(self.model).tasks:
            # AQE sizes partitions by bytes, which does not reflect request latency.
            # Render the template after repartitioning to avoid shuffling it with every row.
            keys = transcripts.drop("full_dialog_text").columns
            transcripts = transcripts.repartition(n_tasks, *keys)
        prompts = with_prompt(transcripts, self.template)
        answers = self.model.answer(
            prompts.withColumn("prompt_hash", F.xxhash64("prompt"))
        )
        if "reply_id" in answers.columns:
            return answers
        return answers.withColumn("reply_id", F.lit(None).cast("bigint"))

    def prompt_hash(self) -> Column:
        """Return an expression for the prompt hash that ``ask`` stores with each answer."""
        return F.xxhash64(prompt_from(self.template))

    def readable(self, answers: DataFrame) -> DataFrame:
        """Return the answers, repairing malformed replies if ``salvage`` is enabled."""
        return repair_replies(answers) if self.salvage else answers

    def judge(self, answers: DataFrame) -> DataFrame:
        """Parse the replies and return each record with its validation result."""
        return judge_replies(self.readable(answers), self.check)


def log_failures(answers: DataFrame) -> float:
    """Log total and failed answer counts, as a warning if any failed, and return the failure rate."""
    n_total, n_failed = answers.agg(F.count("*"), F.count_if(F.isnull("reply"))).first()
    level = logging.WARNING if n_failed else logging.INFO
    log.log(level, "sent %d prompts to the model; %d failed", n_total, n_failed)
    return n_failed / max(n_total, 1)


def filter_complete_answers(answers: DataFrame, *attempt_columns: str) -> DataFrame:
    """Keep answers for calls with no failed part in the attempt identified by ``attempt_columns``."""
    join_keys = ["dialog_id", *attempt_columns]
    failed_keys = answers.filter(F.isnull("reply")).select(join_keys).distinct()
    return join_skewed(answers, failed_keys, join_keys, "left_anti")
