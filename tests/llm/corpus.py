"""Helpers for building small test corpora. All words and documents are synthetic."""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import product
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from seatkeeper.llm.tokens import resolve_tokenizer_path
from tests.tables import make_df

_SYLLABLES = "ba ko mi ru te lan sor vé ñu dü pel gra tho wen".split()
VOCABULARY = ["".join(parts) for n in (2, 3) for parts in product(_SYLLABLES, repeat=n)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "x",
    "🙂 汉字 İß\u00a0 \u2003ﬁ e\u0301\x00",
    "a" * 30_000,
    "one\n\n\ntwo\r\none\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row doc node class root content bucket block shard part size weight quota epoch offset start length "
    "votes kept score host template line shape dropped n_words _lane with.dot"
).split()


def prose(
    rng: Random,
    n_words: int,
    vocabulary: Sequence[str] = VOCABULARY,
    line_words: int = 40,
) -> str:
    words = rng.choices(vocabulary, k=n_words)
    return "\n".join(
        " ".join(words[start : start + line_words]) + "."
        for start in range(0, n_words, line_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with random out-of-vocabulary words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices("qxzjfh", k=12))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of `doc_id`, `text` and optionally `source` and `lang`."""
    padded_rows = [(*row, *("web", "en")[len(row) - 2 :]) for row in rows]
    df = make_df(
        spark,
        padded_rows,
        doc_id="bigint",
        text="string",
        source="string",
        lang="string",
    )
    return df.select(
        "doc_id",
        "text",
        "lang",
        "source",
        length("text").cast("bigint").alias("n_chars"),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()
