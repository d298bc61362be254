"""A rule-based substitute for the language model that needs no external service.

It parses a prompt and replies in the real model's format, with one record for each transcript
line that mentions a bank, a country and a percentage.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.numbers import NUMBER_PATTERN, PERCENT_SIGN
from quotelens.functions.prompts import ID_PLACEHOLDER, TEXT_PLACEHOLDER, split_template
from quotelens.functions.replies import FENCE_CLOSE, FENCE_OPEN, NO_DATA
from quotelens.functions.text import MISSING, normalize_name
from quotelens.inference.calls import CallPolicy
from quotelens.inference.extractor import Extractor
from quotelens.inference.models import FunctionModel
from quotelens.operators.mentions import (
    MAX_BROADCAST_CHARS,
    SpellingDictionary,
    SpellingMatcher,
)
from quotelens.operators.rules import MarketCheck
from quotelens.operators.transcripts import LINE_BREAK
from quotelens.schemas import OPTIONAL_FIELDS
from quotelens.settings import Market
from quotelens.sources.scratch import stage

_PERCENTAGE = re.compile(f"(?<![0-9])({NUMBER_PATTERN}) *{PERCENT_SIGN}")

_PLACEHOLDER_GROUPS = {
    ID_PLACEHOLDER: ("dialog_id", r"-?[0-9]+|\S+?"),
    TEXT_PLACEHOLDER: ("transcript", r".*"),
}


def build_offline_extractor(
    template: str, aliases: DataFrame, market: Market
) -> Extractor:
    """Build a rule-based extractor; ``MarketCheck`` suffices as its names are already canonical."""
    return Extractor(template, RuleBasedModel(template, aliases), MarketCheck(market))


def build_glossary_dictionary(
    aliases: DataFrame, max_broadcast_chars: int = MAX_BROADCAST_CHARS
) -> SpellingDictionary:
    """Build a dictionary of bank and country aliases labelled with ``QuoteReader`` glossary entries."""
    entity_aliases = aliases.filter(F.col("kind").isin("bank", "country"))
    entry = F.to_json(F.array("kind", normalize_name("spelling"), "canonical"))
    return SpellingDictionary(
        entity_aliases.withColumn("label", entry), max_broadcast_chars
    )


class RuleBasedModel:
    """A ``Model`` that extracts quotes by matching banks and countries from the alias dictionary."""

    def __init__(
        self,
        template: str,
        aliases: DataFrame,
        max_broadcast_chars: int = MAX_BROADCAST_CHARS,
    ):
        self._dictionary = build_glossary_dictionary(aliases, max_broadcast_chars)
        self._template = template

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Generate replies, using per-prompt glossaries if the dictionary is too large to broadcast."""
        if self._dictionary.entries is not None:
            glossary = [label for _, label in self._dictionary.entries]
            connect = partial(QuoteReader, self._template, glossary)
        else:
            prompts = self._with_glossaries(stage(prompts, "prompts"))
            connect = partial(_build_glossary_reader, self._template)
        return FunctionModel(connect, CallPolicy(max_retries=0)).answer(prompts)

    def _with_glossaries(self, prompts: DataFrame) -> DataFrame:
        glossaries = self._dictionary.search(prompts, "prompt")
        enriched_prompts = prompts.join(
            glossaries, prompts.drop("prompt").columns, "left"
        )
        return enriched_prompts.withColumn("prompt", F.struct("prompt", "labels")).drop(
            "labels"
        )


class QuoteReader:
    """Callable that extracts quotes from a prompt and formats them as a model reply.

    ``glossary`` holds JSON triples of kind, normalized spelling and canonical name. The template
    is needed to separate the transcript from the surrounding examples, which also contain quotes.
    """

    def __init__(self, template: str, glossary: Iterable[str]):
        self._layout = _compile_prompt_pattern(template)
        entries = [json.loads(entry) for entry in glossary]
        self._banks, self._countries = (
            SpellingMatcher(
                (spelling, name)
                for kind, spelling, name in entries
                if kind == target_kind
            )
            for target_kind in ("bank", "country")
        )

    def __call__(self, prompt: str) -> str:
        match = self._layout.fullmatch(prompt)
        if match is None:
            raise ValueError("the prompt was not made from this model's template")
        fields = match.groupdict()
        quotes = filter(
            None, map(self._quote, fields.get("transcript", "").split(LINE_BREAK))
        )
        records = [{"dialog_id": fields.get("dialog_id"), **quote} for quote in quotes]
        if not records:
            return NO_DATA
        return FENCE_OPEN + json.dumps(records, ensure_ascii=False) + FENCE_CLOSE

    def _quote(self, line: str) -> dict | None:
        percent_match = PERCENT_SIGN in line and _PERCENTAGE.search(line)
        if not percent_match:
            return None
        commission = float(percent_match[1].replace(",", "."))
        bank = _find_first_mention(self._banks, line)
        country = _find_first_mention(self._countries, line)
        if bank is None or country is None or not math.isfinite(commission):
            return None
        return {
            "transfer_country": country,
            "transfer_commission": commission,
            "competitor_bank": bank,
            **dict.fromkeys(OPTIONAL_FIELDS, MISSING),
        }


def _find_first_mention(matcher: SpellingMatcher, line: str) -> str | None:
    """Return the first name mentioned, breaking ties by longest match, then lexicographically."""
    candidates = [
        (position, -length, name) for position, length, name in matcher.find(line)
    ]
    return min(candidates)[2] if candidates else None


def _compile_prompt_pattern(template: str) -> re.Pattern:
    """Compile a regex that matches the rendered template and captures its placeholder values."""
    pattern, seen_groups = "", set()
    for segment in split_template(template):
        if segment in _PLACEHOLDER_GROUPS:
            group, subpattern = _PLACEHOLDER_GROUPS[segment]
            pattern += (
                f"(?P={group})"
                if group in seen_groups
                else f"(?P<{group}>{subpattern})"
            )
            seen_groups.add(group)
        else:
            pattern += re.escape(segment)
    return re.compile(pattern, re.DOTALL)


def _build_glossary_reader(template: str) -> Callable[[dict], str]:
    return lambda request: QuoteReader(template, request["labels"] or ())(
        request["prompt"]
    )
