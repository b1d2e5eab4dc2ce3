"""Small synthetic corpora and pure-Python reference implementations for the corpus tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hingeline.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_REGEX = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "an er th in on re ou ea st ble tion ment che ung que lla".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size count key _key _hash _salt text_hash host path line words document kept copies copy "
    "node fingerprint component_id score shard slot target total before fitting place ids digest"
).split()


def generate_text(seed: int, n_words: int, words_per_line: int = 25) -> str:
    """Generate synthetic sentences deterministically from the seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice([""] * 8 + [",", "."])
        for _ in range(n_words)
    ]
    line_starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]).capitalize()
        for start in line_starts
    )


def document(doc_id: int | None, text: str | None, source="site", lang="en") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "non breaking spaces\x1cand\x85controls\x00 stay",
    "ÀÉÎ İß ΟΔΟΣ 漢字 🙂 é <|endoftext|> it's #1 & 100% $5 | <a>",
    "again " * 40,
    "same line\nsame line\n\n\nsame line \nother\r\nother\r",
    "x" * 5000,
    generate_text(1, 60),
    generate_text(1, 60),
    generate_text(2, 30_000),
]
EDGE_CASE_DOCUMENTS = [
    *(
        document(i, text, [None, "a", "é"][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    document(-5, generate_text(3, 80), lang=None),
    document(2**62, generate_text(4, 80)),
    document(77, generate_text(5, 80)),
    document(77, generate_text(5, 80)),
    document(None, generate_text(6, 80)),
]


def frame(spark, data: list[dict], schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal column names."""
    data = create_local_df(spark, data, schema).repartition(3)
    return data.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in data.columns}
    )


def to_sorted_tuples(data: DataFrame | list[dict], *columns: str) -> list[tuple]:
    """Return the selected columns as sorted tuples for order-independent comparison."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted((tuple(row[name] for name in columns) for row in rows), key=repr)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
