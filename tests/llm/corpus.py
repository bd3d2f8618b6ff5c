"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame, get_sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two   words \n",
    "It's  they'll\n\n  we've 1,234.5 x  y  z　\n\x85 \x1c end. ,a.'s \r\n",
    "ÀÉÎ Straße İstanbul ǅ 日本語のテキスト 한국어 русский 👩‍👩‍👧 é \x00 � ▁ Ġ",
    "before <|endoftext|> after  <|endoftext|><unk> ⟨unknown⟩",
    "x" * 30_000,
    "again and " * 20_000,
    "one",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_CONFLICTING_COLUMNS = """own row node digest size group score strength spans ids kept good counts batch part
    n_words n_tokens length start position keeper word count _word _bits _salt""".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 3_000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo ché ba".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 2])[0] for word in words
    )


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    """Split `text` on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def get_fold(doc_id: int) -> int:
    """Return the fold (0-4) assigned to a document by hashing its ID."""
    return zlib.crc32(str(doc_id).encode()) % 5


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of `texts` with sequential IDs starting at 0."""
    return frame(spark, "doc_id long, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or need quoting."""
    return df.withColumns(
        {name: lit("extra") for name in [*_CONFLICTING_COLUMNS, "a.b c"]}
    )


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{get_sample_dir(scale)}/{table_name}.parquet").to_pylist()


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write `tables` to `output_dir` and return its path. Omitted corpus tables are written empty."""
    for name in ("documents", "labels", "embeddings", "conversations"):
        schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
