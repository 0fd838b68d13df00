"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gridseries.llm.tokenization import DEFAULT_TOKENIZER
from tests.made_up import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "ÉCOLE école İ ſ \N{KELVIN SIGN}\xa0nbsp\N{EM SPACE}em\x1cfile\x85next 😀 漢字",
    "nul\x00inside a\x7fb it's  they'LL \n\n x \n y\r\nz  ",
    "<|endoftext|> spelled out",
    "same same same same same same",
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    anchor block bits cell content_hash copies count depth document fingerprint first grade hash id
    ids item_ids key label length line measures n_hit n_lines n_removed n_words offset pages piece
    position rank repeated root score sequence_id site size spans start state toxic training turns
    window word words
""".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate `n_words` random words from `seed`, with occasional line breaks."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(19 * " " + "\n") for word in words).strip()


def make_corpus_df(
    rows: Iterable[tuple[int | None, str | None]], source: str = "site"
) -> DataFrame:
    """Build a multi-partition DataFrame of documents from `(doc_id, text)` pairs."""
    documents = (
        {"doc_id": doc_id, "text": text, "source": source} for doc_id, text in rows
    )
    return make_df("doc_id long, text string, source string", documents).repartition(3)


def make_edge_case_rows(
    long_words: int = 20_000,
) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, a very long text, a duplicate row, and duplicate and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, -2),
        (20, generate_text("long", long_words)),
        (21, generate_text("twice", 60)),
        (21, generate_text("twice", 60)),
        (22, generate_text("shared id", 60)),
        (22, generate_text("other text", 70)),
        (None, generate_text("no id", 60)),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_reference_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, eos_token_id: int) -> list[int]:
    return [
        *load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by `repr` for a null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
