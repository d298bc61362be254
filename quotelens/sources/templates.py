"""Read prompt templates to embed in the query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.errors import UnresolvedSourceError

DEFAULT_TEMPLATE = "quotes_full"


def find_template(templates: DataFrame, name: str = DEFAULT_TEMPLATE) -> str | None:
    """Return the text of the named template, or ``None`` if it does not exist."""
    row = (
        templates.filter(F.col("template_name") == name).select("template_text").first()
    )
    return row[0] if row else None


def read_template(templates: DataFrame, name: str = DEFAULT_TEMPLATE) -> str:
    """Return the text of the named template, raising ``UnresolvedSourceError`` if missing."""
    text = find_template(templates, name)
    if text is None:
        raise UnresolvedSourceError(f"there is no prompt template {name!r}")
    return text
