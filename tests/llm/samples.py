"""Small synthetic text corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Column names that the operators use internally.
CLASHING_NAMES = """
    _bitmap _bucket carried cell copies count dropped failed found kept key lines n_words payload refers_to row score
    shingles size spans start tags taken target weight words
""".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate natural-looking text that shares no word 5-gram with text from another seed."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("aeioulmnrst", k=rng.randint(4, 8))) for _ in range(words)
    )
    stop_words = ["the", "of", "and"]
    return " ".join(
        rng.choice(stop_words) if i % 4 == 3 else word
        for i, word in enumerate(random_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nTwo  words\n",
    "no\xa0break here\x1c\x85  but\x00here",
    "ÉCOLE école İstanbul ΟΔΟΣ ß é ́x J̌ 漢字かな 😀😀",
    'it\'s "quoted"! <|endoftext|> <|ENDOFTEXT|>x<|startoftext|> 12,345.6',
    "x" * 3_000,
]


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build a documents DataFrame from strings (assigned 0-based ids) or ``(id, text[, source])`` tuples."""
    rows = [
        (*(row if isinstance(row, tuple) else (i, row)), "web")[:3]
        for i, row in enumerate(texts)
    ]
    document_rows = [
        (doc_id, text, "en", source, len(text or "") or None)
        for doc_id, text, source in rows
    ]
    return make_df(spark, document_rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("extra") for name in [*CLASHING_NAMES, "dotted.name"]}
    return rows.withColumns(
        {**extra_columns, "notes": F.create_map(F.lit("a"), F.lit(1))}
    )
