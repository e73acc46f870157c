"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tacitrec.llm.queries import SCHEMAS
from tests.builders import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "size",
    "score",
    "copies",
    "root",
    "count",
    "gaps",
    "payload",
    "digest",
    "a.b",
)

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "en": "the and ing th wh ed ly ou sh ea".split(),
    "de": "sch ung ein ich keit zu ä ö der pf".split(),
    "fr": "é è eau que oi ier aux ç les ment".split(),
}


def prose(seed: int, num_words: int = 60, language: str = "en") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names conflict with the operators' internal columns."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text, language, source) tuples and add the conflicting columns."""
    return with_conflicting_columns(
        table(spark, rows, SCHEMAS["documents"]).coalesce(2)
    )
