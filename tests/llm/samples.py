"""Small synthetic corpora for the operator tests."""

import random
import zlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.datasets import frame
from tillbook.llm.tokens import Encoding

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    a b block bucket class_id copies depth digest draw epoch first floor group ids key label length line line_no lines
    emptied n node offset piece position rank row score shard size start surplus tile weight _bits _own _salt _word
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Zoë’s  café,\tnaïve!\r\n日本語 \U0001f600 x y  z",
    "a\x00b",
]


def make_random_text(num_words: int, seed: int) -> str:
    """Generate random words mixed with a few frequent stop words. Different seeds share almost no word sequences."""
    rng = random.Random(seed)

    def make_word() -> str:
        random_word = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9))
        )
        return rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else random_word

    return " ".join(make_word() for _ in range(num_words))


def replace_random_words(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] += rng.choice("abcdefghijklmnopqrstuvwxyz")
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("in the way")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows, plus conflicting columns that must not affect results."""
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))


def reference_token_ids(
    encoding: Encoding, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each text directly with the tokenizer, without chunking, and append the end-of-text token."""
    tokenizer = Tokenizer.from_file(encoding.path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoding.end_id]
        for text in texts
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
