"""Prompts and chat-completion requests."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prompt template placeholders.
ID_PLACEHOLDER = "{dialog_id}"
TEXT_PLACEHOLDER = "{dialog_text}"

# Sampling parameters: a single, near-deterministic completion.
COMPLETIONS = 1
TEMPERATURE = 0.01

_PLACEHOLDER = re.compile(
    f"({re.escape(ID_PLACEHOLDER)}|{re.escape(TEXT_PLACEHOLDER)})"
)


def split_template(template: str) -> list[str]:
    """Split the template into literal text and placeholders, preserving order."""
    return _PLACEHOLDER.split(template)


def render_prompt(template: str, dialog_id: Column, transcript: Column) -> Column:
    """Substitute the dialog ID and transcript into the template.

    The parts are concatenated, so transcript text is never interpreted as a placeholder, a
    format specifier or an escape sequence.
    """
    values = {ID_PLACEHOLDER: dialog_id.cast("string"), TEXT_PLACEHOLDER: transcript}
    parts = split_template(template)
    return F.concat(
        *(values[part] if part in values else F.lit(part) for part in parts)
    )


def chat_request(
    prompt: Column, model_name: str, temperature: float = TEMPERATURE
) -> Column:
    """Build the JSON body of a chat-completion request with the prompt as its only message."""
    message = F.struct(F.lit("user").alias("role"), prompt.alias("content"))
    return F.to_json(
        F.struct(
            F.lit(model_name).alias("model"),
            F.array(message).alias("messages"),
            F.lit(COMPLETIONS).alias("n"),
            F.lit(temperature).alias("temperature"),
        )
    )
