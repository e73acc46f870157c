"""Jobs that serve recommendations."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from tacitrec.core.joins import DEFAULT_VALUES_PER_ROW, join_lookup
from tacitrec.core.scratch import stage_table
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.measures import TOP_K
from tacitrec.model.network import ITEM
from tacitrec.model.weights import Model, EmbeddingTable
from tacitrec.operators.events import PurchaseRule, find_events, find_purchases
from tacitrec.operators.properties import aggregate_properties
from tacitrec.operators.ranking import recommend
from tacitrec.operators.requests import (
    RoutedRequests,
    answer_requests,
    build_result_fragments,
)
from tacitrec.plans.epochs import TrainingSettings
from tacitrec.plans.preparation import prepare_event_ratings
from tacitrec.plans.training import load_or_train
from tacitrec.sources import schemas
from tacitrec.sources.versions import VersionStore


def serve_requests(
    requests: DataFrame, purchases: DataFrame, model: Model, output_folder: str
) -> DataFrame:
    """Answer all requests, write a new version of the output folder, and return the answers.

    The parts are ``answers`` (one row per request and target), ``results`` (one JSON line per accepted request,
    even if it has no targets) and ``quarantine`` (requests with both ids missing, no ``num`` or an unknown subject).
    """
    schemas.check_schema(requests, schemas.REQUESTS_SCHEMA, "the requests")
    routed = RoutedRequests.of(requests, model)
    version = VersionStore(model.spark, output_folder).begin()
    answers = version.write(
        answers=answer_requests(routed, purchases, model), quarantine=routed.rejected
    )["answers"]
    _write_results(routed, answers, version.path("results"))
    version.commit({"quarantined": routed.rejected_count})
    return answers


def _write_results(routed: RoutedRequests, answers: DataFrame, path: str) -> None:
    """Write one line per result. Results too large for a single value are written as consecutive fragments."""
    fragments = build_result_fragments(routed.accepted, answers).repartition(
        "request_id"
    )
    fragments = fragments.sortWithinPartitions("request_id", "part")
    if routed.largest_num <= ResourceLimits.of(answers.sparkSession).group_rows:
        fragments.select("fragment").write.text(path)
    else:
        fragments.selectExpr(r"IF(is_last, fragment || '\n', fragment)").write.text(
            path, lineSep=" "
        )


def recommend_from_events(
    events: DataFrame,
    requests: DataFrame,
    app_name: str,
    event_name: str,
    folder: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Prepare ratings, train and publish a model, and serve the requests with the published model.

    Outputs are written to ``ratings``, ``model`` and ``answers`` under ``folder``. After an interruption, training
    resumes from the last checkpoint. A model already published for these events is not retrained.
    """
    ratings = prepare_event_ratings(
        events, app_name, event_name, posixpath.join(folder, "ratings")
    )
    model = load_or_train(ratings, posixpath.join(folder, "model"), settings)
    return serve_requests(
        requests, ratings.table, model, posixpath.join(folder, "answers")
    )


def recommend_listed(
    events: DataFrame,
    rule: PurchaseRule,
    model: Model,
    required_properties: Sequence[str],
    num: int = TOP_K,
) -> DataFrame:
    """Return each user's top unpurchased items among those that exist and have all ``required_properties``.

    Other items are filtered out before scoring and ranking. Each required property is returned as a column.
    """
    if not required_properties:
        raise ValueError("name at least one required property")
    properties = aggregate_properties(
        find_events(events, rule.app_name, entity_type=ITEM), required_properties
    )
    property_cols = [
        F.max(when(col("name") == name, col("value"))).alias(name)
        for name in required_properties
    ]
    items = model.items.table.withColumn(
        "entity_id", concat(lit(rule.item_prefix), "item_id")
    )
    listed_items = stage_table(
        items.join(
            properties.groupBy("entity_id").agg(
                struct(*property_cols).alias("properties")
            ),
            "entity_id",
        ),
        "listed-items",
        longest="coalesce(max(octet_length(to_json(properties))), 0)",
    )
    filtered_model = replace(
        model, items=EmbeddingTable(ITEM, listed_items.table, listed_items.rows)
    )
    recommendations = recommend(filtered_model, find_purchases(events, rule), num=num)
    with_properties = join_lookup(
        recommendations,
        listed_items.table.select("item_id", "properties"),
        "item_id",
        lookup_rows=listed_items.rows,
        row_values=DEFAULT_VALUES_PER_ROW + listed_items.measures["longest"] // 8,
        raw_facts=True,
    )
    return with_properties.select(*recommendations.columns, "properties.*")
