"""Small test corpora. All texts, addresses and numbers here are synthetic."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "Same text",
    "SAME TEXT",
    "Same text",
    "it's  two spaces,\n\nthey'll say: 12,345.6 <|endoftext|>  ",
    "İstanbul ΟΔΟΣ straße é \u00a0 wide\u2003space \x1c\x00 \U0001f600!",
    "日本語のテキスト。 русский текст",
    "a" * 30_000,
    "long text, with many words. " * 4_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "line place key row rest count score ids block kept fingerprint removed found version "
    "length draw spans position id vector shard a.b"
).split()


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a `(doc_id, text)` DataFrame with extra columns that test for name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return with_conflicting_columns(docs).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a duplicate row, an id with two texts, and a null id."""
    rows = [(10 * i - 20, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return (
        rows
        + [(500, "twice over")] * 2
        + [(600, "one"), (600, "other"), (None, "anon")]
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su tar vel"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def replace_words(text: str, *word_indices: int) -> str:
    """Replace the words of `text` at `word_indices` with a placeholder."""
    return " ".join(
        "xxxxx" if i in word_indices else word for i, word in enumerate(text.split(" "))
    )


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé\U0001f600"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name: str, texts) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and return the token ids."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
