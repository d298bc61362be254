"""Synthetic edge-case texts for tests."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "it's they'll we've I'M 'd ''s   x\n\n y \u00a0z\u2003 \u3000w  ",
    "Ünïcödé İSTANBUL ſ K e\u0301 — русский текст, 漢字かな 🙂🙂 ٣٤٥ ²",
    "nul\x00 and\x1c separators\x1f \x85 here",
    "<|endoftext|> is only text",
    "a" * 5000 + " " * 3000 + "=" * 2500,
]


def generate_text(seed, n_words):
    """Generate ``n_words`` random pseudo-words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


LONG_TEXT = generate_text("long", 200_000)
