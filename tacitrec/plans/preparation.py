"""Jobs that convert raw events or ratings files into indexed ratings with a train/holdout split."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tacitrec.core.scratch import stage_table
from tacitrec.operators.events import (
    PAIR_KEYS,
    PurchaseRule,
    find_purchases,
    find_malformed_purchases,
    get_purchase_changes,
)
from tacitrec.operators.ratings import (
    Ratings,
    build_ratings,
    validate_indexes,
    index_and_split,
)
from tacitrec.sources import schemas
from tacitrec.sources.keyed_table import KeyedTable
from tacitrec.sources.text_files import invalid_rating_lines, parse_rating_lines
from tacitrec.sources.versions import Version, VersionStore

MIN_FILE_RATINGS = 20
LATEST_PURCHASES_SCHEMA = (
    "user_id bigint, item_id bigint, event_id bigint, ts timestamp_ntz"
)

_INDEX_MAP_PARTS = ("user_map", "item_map")


def prepare_event_ratings(
    events: DataFrame, app_name: str, event_name: str, output_folder: str
) -> Ratings:
    """Convert an app's purchases into ratings and write them as a new version of the output folder.

    The parts are ``ratings``, ``user_map``, ``item_map`` and ``quarantine`` (purchases with malformed ids).
    The version is committed only after the written index maps are validated against the written ratings.
    """
    schemas.check_schema(events, schemas.EVENTS_SCHEMA, "the event table")
    rule = PurchaseRule(app_name, event_name)
    ratings = build_ratings(find_purchases(events, rule))
    source = {"app_name": app_name, "event_name": event_name}
    return _write_ratings(
        ratings,
        {"ratings": ratings.table},
        find_malformed_purchases(events, rule),
        source,
        output_folder,
    )


def prepare_file_ratings(
    spark: SparkSession,
    read_lines: Callable[[], DataFrame],
    cache_folder: str,
    min_ratings: int = MIN_FILE_RATINGS,
) -> Ratings:
    """Index and split ratings from text files, keeping users with at least ``min_ratings`` valid lines.

    The cache has the parts ``training``, ``holdouts``, ``user_map`` and ``item_map``. A complete cache is reused
    without calling ``read_lines``; if any file is missing, it is rebuilt. Invalid lines other than headers are written
    to the ``quarantine`` part. Duplicate pairs are kept, ids are indexed in input order, and each user's latest rating
    by ``(epoch_seconds, item_id, line_id)`` is held out.
    """
    source = {"min_ratings": min_ratings}
    cached_version = VersionStore(spark, cache_folder).latest()
    if (
        cached_version is not None
        and cached_version.manifest()["source"] == source
        and _is_complete(cached_version)
    ):
        return read_ratings(spark, cache_folder)
    lines = read_lines()
    recency_cols = ["epoch_seconds", "item_id", "line_id"]
    ratings = index_and_split(
        parse_rating_lines(lines), min_ratings, "line_id", recency_cols
    )
    ratings_df = ratings.table.select(
        "line_id", *PAIR_KEYS, "user_ix", "item_ix", "epoch_seconds", "is_holdout"
    )
    splits = {
        "training": ratings_df.filter("NOT is_holdout"),
        "holdouts": ratings_df.filter("is_holdout"),
    }
    return _write_ratings(
        ratings, splits, invalid_rating_lines(lines), source, cache_folder
    )


def read_ratings(spark: SparkSession, folder: str) -> Ratings:
    """Read the latest ratings in a folder, whether prepared from events or from files."""
    version = VersionStore(spark, folder).current()
    manifest = version.manifest()
    return _assemble_ratings(
        {part: version.read(part) for part in manifest["sizes"]}, manifest["figures"]
    )


def _write_ratings(
    ratings: Ratings,
    rating_parts: Mapping[str, DataFrame],
    invalid_df: DataFrame,
    source: Mapping,
    folder: str,
) -> Ratings:
    version = VersionStore(ratings.table.sparkSession, folder).begin()
    parts = version.write(
        **rating_parts,
        user_map=ratings.users,
        item_map=ratings.items,
        quarantine=invalid_df,
    )
    del parts["quarantine"]
    written_ratings = _assemble_ratings(parts, ratings.figures)
    validate_indexes(written_ratings)
    version.commit(
        {
            "source": source,
            "figures": ratings.figures,
            "sizes": version.part_sizes(*parts),
        }
    )
    return written_ratings


def _assemble_ratings(
    parts: Mapping[str, DataFrame], stats: Mapping[str, int]
) -> Ratings:
    table = reduce(
        DataFrame.unionByName,
        [df for part, df in parts.items() if part not in _INDEX_MAP_PARTS],
    )
    return Ratings(table, *(parts[part] for part in _INDEX_MAP_PARTS), **stats)


def _is_complete(version: Version) -> bool:
    expected_sizes = version.manifest()["sizes"]
    return version.part_sizes(*expected_sizes) == expected_sizes


def open_latest_purchases(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table in ``folder`` that holds the latest purchase for each user-item pair."""
    return KeyedTable(spark, folder, LATEST_PURCHASES_SCHEMA, PAIR_KEYS)


def merge_purchases(table: KeyedTable, purchases: DataFrame) -> DataFrame:
    """Upsert a batch of purchases into the table from :func:`open_latest_purchases` and return the changed rows.

    The merge is idempotent, and late-arriving purchases older than the stored row are ignored.
    """
    changes = stage_table(
        get_purchase_changes(table.read(), purchases), "changed-purchases"
    )
    if changes.rows:
        table.upsert(changes.table)
    return changes.table
