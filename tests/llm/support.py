"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.sources.formats import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
anchor band block count digest finding findings found fraction gaps hits i ids key label lists n
n_tokens node payload rank results root row score size stratum total value verdict x _lane
a.b odd`name
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Ünï çødé 😀 漢字  end",
    "nul\x00 inside",
    "x" * 5000,
]

_COMMON_WORDS = "the of and to a in is it".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of mostly rare synthetic words mixed with common stop words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(
        generate_word() + rng.choice([""] * 9 + [",", "."]) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, fraction: float) -> str:
    """Replace approximately `fraction` of the words in the text with random words."""
    return " ".join(
        generate_text(rng, 1) if rng.random() < fraction else w for w in text.split()
    )


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a documents DataFrame with extra conflicting columns. IDs default to 0, 1, 2, ..."""
    rows = [
        {"doc_id": i, "text": text} for i, text in zip(ids or range(len(texts)), texts)
    ]
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, source string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
