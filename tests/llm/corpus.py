"""Test helpers for generating synthetic text and building document DataFrames."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an ing wh ea sh tion ly ed st".split(),
    "de": "sch ein ung keit ü ß ver ge tz pf ö lich".split(),
    "fr": "é eau oi è ment que ç elle aux ier ai ê".split(),
}
# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "row added key node spans may_match _route score kept rate copies label a.b".split()
)


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate synthetic words from one language's syllables, with occasional periods."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = random_text(rng, 1, "de")
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        F.lit("extra").alias(name)
        for name in CLASHING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_cols)
