"""Test data and helpers for the corpus tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from platewise.llm.tables import SCHEMAS
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  words ",
    "It's 12:30, isn't it?\n\n  We'll see.\r\n",
    "no\u00a0break\u2003or\u0085ascii space",
    "naïve Straße İstanbul ǅ é\u0301",
    "日本語のテキストには空白がない。",
    "\U0001f9ff\U0010ffff\ufffd\x00\x7f",
    "▁marks ▁ like▁these",
    "<s> </s> <unk> <0x41> <|endoftext|> and <|endoftext|",
    " " * 700,
    "a" * 3000,
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate sentences of synthetic words, a few of them frequent and most of them rare."""
    syllables = "ba ke lo mi nu ra se ti vo wa en ar ül é".split()
    words = []
    for _ in range(word_count):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3, 4])))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice(".," + " " * 12)
        )
        words[-1] = words[-1].rstrip()
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Sequence[str | None], tasks: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its id."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, SCHEMAS["documents"], rows).repartition(tasks)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a string column for each space-separated name, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in [*column_names.split(), "a.b"])
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
