"""Aggregate ``$set``, ``$unset`` and ``$delete`` events into the current properties of entities.

Edits apply in ``(event_time, event_id)`` order. ``$set`` creates the entity and sets its keys, ``$unset``
removes keys, and ``$delete`` removes the entity. The final state depends only on the latest edit of each key
and the entity's latest event of each type, so it can be computed with ``max``. This allows partial aggregation
before the shuffle and makes the result independent of arrival order and duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    expr,
    inline,
    lit,
    map_entries,
    map_from_entries,
    struct,
    transform,
    when,
)

from tacitrec.core.joins import join_lookup, refine_row_bound
from tacitrec.core.scratch import stage_table

SET, UNSET, DELETE = "$set", "$unset", "$delete"
KEY_SCOPE = "key"
ENTITY_KEYS = ["entity_type", "entity_id"]
EDIT_KEYS = [*ENTITY_KEYS, "scope", "name"]
EDIT_SCHEMA = (
    "entity_type string, entity_id string, scope string, name string, "
    "stamp struct<event_time:timestamp_ntz,event_id:bigint>, is_set boolean, value string"
)

# Estimated broadcast size of an entity's two string keys, as an equivalent count of numeric values.
_ENTITY_VALUES = 16


def get_latest_edits(events: DataFrame) -> DataFrame:
    """Return the latest edit per entity, scope and name. Supports streaming DataFrames.

    When ``scope`` is ``key``, the row is the latest edit of the property ``name``. Otherwise ``scope`` is an
    event name, and the row represents the entity's latest event of that type.
    """
    entity_edit = struct(
        col("event").alias("scope"), lit("").alias("name"), lit(None).alias("value")
    )
    key_edits = transform(
        map_entries(when(col("event") != DELETE, col("properties"))),
        lambda entry: struct(
            lit(KEY_SCOPE).alias("scope"),
            entry["key"].alias("name"),
            entry["value"].alias("value"),
        ),
    )
    edit = struct(
        struct("event_time", "event_id").alias("stamp"),
        (col("event") == SET).alias("is_set"),
        "value",
    )
    return (
        events.filter(col("event").isin(SET, UNSET, DELETE))
        .select("*", inline(concat(array(entity_edit), coalesce(key_edits, array()))))
        .groupBy(*EDIT_KEYS)
        .agg(F.max(edit).alias("edit"))
        .select(*EDIT_KEYS, "edit.*")
    )


def join_entities(
    df: DataFrame, entities: DataFrame, how: str, max_entities: int
) -> DataFrame:
    """Join ``df``, which may be heavily skewed by entity, to a lookup table of at most ``max_entities`` entities."""
    entities, max_rows = refine_row_bound(entities, max_entities, _ENTITY_VALUES)
    return join_lookup(
        df, entities, ENTITY_KEYS, how, lookup_rows=max_rows, row_values=_ENTITY_VALUES
    )


def flag_live_keys(edits: DataFrame, max_entities: int) -> DataFrame:
    """Return every key in the latest edits, with ``is_live`` marking those that are still set.

    ``max_entities`` is an upper bound on the number of entities in ``edits``.
    """
    deletes = edits.filter(col("scope") == DELETE).select(
        *ENTITY_KEYS, col("stamp").alias("deleted")
    )
    key_edits = edits.filter(col("scope") == KEY_SCOPE)
    return join_entities(key_edits, deletes, "left", max_entities).select(
        *ENTITY_KEYS,
        "name",
        "value",
        col("stamp.event_time").alias("set_at"),
        expr("is_set AND (deleted IS NULL OR stamp > deleted)").alias("is_live"),
    )


def aggregate_properties(events: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return one row per entity and live key, for entities whose final state has all ``required`` keys."""
    edits = stage_table(get_latest_edits(events), "edits")
    live_keys = (
        flag_live_keys(edits.table, edits.rows).filter("is_live").drop("is_live")
    )
    if not required:
        return live_keys
    required_counts = (
        live_keys.filter(col("name").isin(*required)).groupBy(*ENTITY_KEYS).count()
    )
    complete_entities = required_counts.filter(col("count") == len(set(required)))
    return join_entities(live_keys, complete_entities, "left_semi", edits.rows)


def aggregate_entities(
    events: DataFrame, property_names: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return one row per entity that exists in the final state and has all ``required`` keys.

    ``property_count`` counts all its live keys, ``properties`` maps those in ``property_names`` to their values,
    and ``last_updated`` is the time of its latest edit of any type.
    """
    edits = stage_table(get_latest_edits(events), "edits")
    created, deleted = (
        F.max(when(col("scope") == event_name, col("stamp")))
        for event_name in (SET, DELETE)
    )
    live_entities = (
        edits.table.filter(col("scope") != KEY_SCOPE)
        .groupBy(*ENTITY_KEYS)
        .agg(
            created.alias("created"),
            deleted.alias("deleted"),
            F.max("stamp.event_time").alias("last_updated"),
        )
        .filter("created IS NOT NULL AND (deleted IS NULL OR created > deleted)")
    )
    selected_entries = collect_list(
        when(col("name").isin(list(property_names)), struct("name", "value"))
    )
    entity_properties = (
        flag_live_keys(edits.table, edits.rows)
        .filter("is_live")
        .groupBy(*ENTITY_KEYS)
        .agg(
            count("*").cast("int").alias("property_count"),
            count_if(col("name").isin(list(required))).alias("required_count"),
            map_from_entries(selected_entries).alias("properties"),
        )
    )
    return (
        live_entities.join(entity_properties, ENTITY_KEYS, "left")
        .fillna(0, ["property_count", "required_count"])
        .filter(col("required_count") == len(set(required)))
        .withColumn("properties", coalesce("properties", create_map()))
        .select(*ENTITY_KEYS, "property_count", "properties", "last_updated")
    )
