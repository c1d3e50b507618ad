"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "ka lo mi nu ta ke la mo".split(),
    "bb": "brr str wix zyp vrach schw prz gyx".split(),
    "cc": "жи да но ры сту ве пол ку".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id key row node root rank label turn score predicted lang_pred component_id fingerprint piece"
    " length start end ids offset item_id entry prefix position folder notice digest nearest vector"
    " rule verdict host _salt _range _key _own"
).split()


def generate_text(seed: object, num_words: int = 60, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(f"{seed}")

    def generate_word(position: int) -> str:
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        return word.title() if position % 9 == 0 else word + "." * (position % 9 == 8)

    return " ".join(map(generate_word, range(num_words)))


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "Two  words"),
    (5, "Two  words"),
    (5, "The same id with another text."),
    (None, "A text without an id."),
    (-7, "12 345 !!! \x00 \U0001f600 \U000e0041"),
    (2**62, "İstanbul ΟΔΟΣ straße\u00a0日本語のテキスト e\u0301 \u2028 x\x1cy\x0bz"),
    (9, generate_text("long", 70_000)),
    (10, "x" * 20_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with operator columns, plus one with a dotted name."""
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))
