"""Small test corpora and query plan assertions. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelstar.operators.tables import create_literal_df
from tests.support import physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row id_key text_key set_id size columns block blocks lines hash count leads label draw chance features score "
    "kept n_words n_tokens start key_0 lane name slot position in_mix bit piece candidate spans item_id a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n",
    "it's 42, isn't it?! 'd 'S x'll",
    "a b  c\x85 \x1cd 　 e",
    "ÉCOLE Straße İstanbul ΟΔΟΣ J̌ é ́x K",
    "日本語のテキスト 😀😀 привет мир",
    "nul\x00byte \x00",
    "end<|endoftext|>start \n\n<|endoftext|>  <|startoftext|> <|ENDOFTEXT|>",
    "x" * 300 + " " + "x" * 299 + "y",
]

_STOP_WORDS = "the of and to in is".split()


def prose(seed: int, words: int = 80, line_words: int = 20) -> str:
    """Generate deterministic synthetic prose. Texts from different seeds share no passages."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 4 == 1:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 10)))

    starts = range(0, words, line_words)
    return "\n".join(
        " ".join(map(generate_word, range(i, min(i + line_words, words)))) + "."
        for i in starts
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` rows, plus the `CONFLICTING_COLUMN_NAMES` columns."""
    df = create_literal_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering `EDGE_CASE_TEXTS`, a very long text, a duplicate row, and duplicate, extreme and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, prose(100, 30_000)),
        (101, prose(101)),
        (101, prose(101)),
        (102, prose(102)),
        (102, prose(103)),
        (-(2**63), prose(104)),
        (2**62, prose(105)),
        (None, prose(106)),
        (None, None),
    ]


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", physical_plan(df))


def assert_no_shuffle(df: DataFrame) -> None:
    assert "Exchange" not in physical_plan(df)
