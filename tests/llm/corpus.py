"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.datasets import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "\0",
    "a\tb\r\nc  d ",
    "naïve café 😀 ไทย 漢字 é",
    "İſK    ",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """n_tokens token_ids secrets licenses Score contaminated kept base_score repeat_spans item_ids row
    masked source content id label chosen digest draw a.b""".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words with few duplicates."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def replace_words(text: str, replacement_count: int, seed: int) -> str:
    """Replace randomly chosen words in ``text`` with new ones."""
    tokens, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(tokens)), replacement_count):
        tokens[position] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return create_literal_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def brute_force_components(nodes, edges) -> dict:
    """Compute connected components by brute force, labeling each with its smallest node."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
