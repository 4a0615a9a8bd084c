"""Synthetic text data and helpers for the tests."""

import random
import re

from tests.support import get_executed_plan, create_df

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ke",
    "li",
    "mo",
    "nu",
    "pa",
    "re",
    "si",
    "tö",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1], k=count)
    return "".join(
        word + separator for word, separator in zip(words(rng, count), separators)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\x00 \x1c\x85   \U0001f9a0 İSTANBUL ß é 漢字かな",
    "<|endoftext|> it's <|endoftext",
    "x" * 70_000,
    prose(random.Random(0), 400_000),
    "a b c d e a b c d e\na b\n \n \na b\r\na b",
]


def split(text: str | None) -> list[str]:
    """Split the text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def documents(spark, texts, lang="en"):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    rows = [(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    return create_df(spark, "doc_id long, text string, lang string", rows)


def make_labels(spark, labels):
    """Create a DataFrame of labels with sequential document IDs starting at 0."""
    return create_df(spark, "doc_id long, label int", enumerate(labels))


def has_native_plan(df) -> bool:
    """Return whether the plan is free of Python UDFs and Cartesian or nested loop joins."""
    return not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
