"""User-item purchase pairs, indexed for lookups by user or item without a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.operators.events import PAIR_KEYS
from tacitrec.operators.requests import SUBJECT_KEYS, to_bidirectional_links
from tacitrec.sources.keyed_table import KeyedTable

_SCHEMA = "subject_type string, subject bigint, user_id bigint, item_id bigint"


class PurchaseLinks:
    """A bidirectional index that stores each pair twice: once keyed by user and once by item."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark,
            folder,
            _SCHEMA,
            [*SUBJECT_KEYS, *PAIR_KEYS],
            lookup_keys=SUBJECT_KEYS,
        )

    def add(self, purchases: DataFrame) -> None:
        """Upsert the distinct ``(user_id, item_id)`` pairs in ``purchases``. The operation is idempotent."""
        self._table.upsert(
            to_bidirectional_links(purchases.select(PAIR_KEYS).distinct())
        )

    def around(self, subjects: DataFrame) -> DataFrame:
        """Return a superset of the pairs for the given ``subject_type`` and ``subject``, possibly with duplicates."""
        return self._table.read_around(subjects).select(PAIR_KEYS)
