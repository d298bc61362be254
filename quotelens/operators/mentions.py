"""Dictionary-based mention matching in text.

A spelling matches if it occurs in the text, case-insensitively, with no letter or digit directly
before or after it. Spellings are matched literally, and matches may overlap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from quotelens.functions.text import WORD_CHARACTERS, normalize_name, extract_words
from quotelens.operators.joins import join_skewed, filter_by_keys
from quotelens.operators.picks import first_per_key
from quotelens.settings import Market
from quotelens.sources.scratch import stage

# Dictionaries up to this many characters are sent to every task; larger ones use a join.
MAX_BROADCAST_CHARS = 2_000_000


class SpellingMatcher:
    """Aho-Corasick matcher that finds all labelled spellings in a single pass over a text."""

    def __init__(self, entries: Iterable[tuple[str, str]]):
        labels_by_spelling: dict[str, set[str]] = {}
        for spelling, label in entries:
            labels_by_spelling.setdefault(spelling, set()).add(label)
        self._automaton = ahocorasick.Automaton()
        for spelling, labels in labels_by_spelling.items():
            self._automaton.add_word(spelling, (len(spelling), sorted(labels)))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """Return the position, length and label of every mention."""
        if not self._automaton:
            return []
        padded = f" {text.lower()} "
        return [
            (end_index - length, length, label)
            for end_index, (length, labels) in self._automaton.iter(padded)
            if not _is_word_character(padded[end_index - length])
            and not _is_word_character(padded[end_index + 1])
            for label in labels
        ]


class SpellingDictionary:
    """Searchable dictionary built from a DataFrame of ``spelling`` and ``label``.

    Its size is computed once. If it fits ``max_broadcast_chars``, it is collected into ``entries``
    and texts are searched map-side, with no shuffle. Otherwise ``entries`` is ``None`` and the
    tokenized texts are joined with the dictionary, which gives the same result.
    """

    def __init__(
        self, spellings: DataFrame, max_broadcast_chars: int = MAX_BROADCAST_CHARS
    ):
        normalized = spellings.select(
            normalize_name("spelling").alias("spelling"), "label"
        )
        self._spellings = normalized.filter(F.col("spelling") != "")
        n_chars = self._spellings.agg(
            F.sum(F.length("spelling") + F.length("label"))
        ).first()[0]
        self.entries: list[tuple[str, str]] | None = None
        if (n_chars or 0) <= max_broadcast_chars:
            self.entries = [tuple(row) for row in self._spellings.collect()]

    def search(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Return rows with a mention, replacing ``text_col`` with their distinct ``labels``."""
        passthrough_cols = [column for column in df.columns if column != text_col]
        df = df.filter(F.isnotnull(text_col)).select(*passthrough_cols, text_col)
        if self.entries is None:
            return _search_by_join(df, text_col, self._spellings).select(
                *passthrough_cols, "labels"
            )
        return _search_map_side(df, text_col, self.entries)


def competitor_dictionary(aliases: DataFrame, market: Market) -> SpellingDictionary:
    """Build a dictionary of bank spellings labelled by canonical name, excluding ``own_bank``."""
    banks = aliases.filter(F.col("kind") == "bank")
    competitors = banks.filter(F.col("canonical") != market.own_bank)
    return SpellingDictionary(competitors.withColumnRenamed("canonical", "label"))


def find_mentions_by_key(texts: DataFrame, spellings: DataFrame, key: str) -> DataFrame:
    """Return ``key, label`` where a ``text`` mentions a normalized ``spelling`` with the same key.

    Use this when the spellings grow with the data. Only texts with a matching key are tokenized
    and joined, and a key with many texts and many spellings does not produce a Cartesian product.
    """
    filtered_texts = filter_by_keys(
        texts.select(key, "text"), spellings, [key]
    ).dropna()
    return _find_mentions(
        _with_digest(filtered_texts, "text"), "text", spellings, [key]
    ).select(key, "label")


def _is_word_character(character: str) -> bool:
    return character.isalpha() or character.isdecimal()


def _search_map_side(
    df: DataFrame, text_col: str, entries: list[tuple[str, str]]
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = SpellingMatcher(entries)
        for batch in batches:
            texts = batch.column(text_col)
            labels_by_row = {
                index: sorted({label for _, _, label in mentions})
                for index, value in enumerate(texts.to_numpy(zero_copy_only=False))
                if (mentions := matcher.find(value))
            }
            matched = batch.drop_columns(text_col).take(
                pa.array(list(labels_by_row), pa.int64())
            )
            labels = pa.array(list(labels_by_row.values()), pa.list_(texts.type))
            yield pa.record_batch(
                [*matched.columns, labels], [*matched.schema.names, "labels"]
            )

    schema = StructType(list(df.drop(text_col).schema)).add(
        "labels", ArrayType(StringType())
    )
    return df.mapInArrow(search_batches, schema)


def _search_by_join(df: DataFrame, text_col: str, spellings: DataFrame) -> DataFrame:
    hashed = _with_digest(df, text_col)
    mentions = _find_mentions(hashed, text_col, spellings, [])
    labels = mentions.groupBy("_digest").agg(
        F.sort_array(F.collect_set("label")).alias("labels")
    )
    return join_skewed(hashed, labels, ["_digest"])


def _with_digest(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_digest", F.unhex(F.sha2(text_col, 256)))


def _find_mentions(
    hashed: DataFrame, text_col: str, spellings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each distinct text to the spellings it mentions that share its ``keys``."""
    # Shuffle tokens with only a digest of their text; join the full text back for candidates only.
    text_keys = ["_digest", *keys]
    texts = hashed.select(*text_keys, F.lower(text_col).alias("text")).dropDuplicates(
        text_keys
    )
    texts = stage(texts, "texts")
    anchors = F.array_append(F.array_distinct(extract_words("text")), "")
    text_tokens = texts.select(*text_keys, F.explode(anchors).alias("anchor"))
    candidates = join_skewed(
        text_tokens, _with_anchor_word(spellings), ["anchor", *keys]
    )
    return join_skewed(candidates, texts, text_keys).filter(
        _mark_boundaries(F.col("text")).contains(_mark_boundaries(F.col("spelling")))
    )


def _with_anchor_word(spellings: DataFrame) -> DataFrame:
    """Add each spelling's rarest word, or '' if it has none, as the blocking key ``anchor``.

    Any text that mentions the spelling must contain this word.
    """
    tokens = spellings.withColumn("anchor", F.explode_outer(extract_words("spelling")))
    tokens = tokens.fillna({"anchor": ""})
    token_counts = join_skewed(tokens, tokens.groupBy("anchor").count(), ["anchor"])
    return first_per_key(token_counts, spellings.columns, ["count", "anchor"]).drop(
        "count"
    )


def _mark_boundaries(lowercase_text: Column) -> Column:
    """Insert word boundary markers: A where a mention may start and Z where it may end."""
    marked = F.regexp_replace(lowercase_text, f"[^{WORD_CHARACTERS}]", "Z$0A")
    return F.concat(F.lit("A"), marked, F.lit("Z"))
