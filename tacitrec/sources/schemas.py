"""Declared schemas of the input tables. Timestamps are in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

EVENTS_SCHEMA = (
    "event_id bigint, app_name string, channel string, event string, entity_type string, entity_id string, "
    "target_entity_type string, target_entity_id string, properties map<string,string>, "
    "event_time timestamp_ntz, creation_time timestamp_ntz"
)
RATING_LINES_SCHEMA = "line_id bigint, file_name string, line string"
REQUESTS_SCHEMA = "request_id bigint, user_id bigint, item_id bigint, num int, requested_at timestamp_ntz"
MODEL_USERS_SCHEMA = "user_id bigint, user_ix bigint, vec array<float>"
MODEL_ITEMS_SCHEMA = "item_id bigint, item_ix bigint, vec array<float>"
MODEL_LAYERS_SCHEMA = "layer_no bigint, kernel array<array<float>>, bias array<float>"
TRAIN_RECORDS_SCHEMA = (
    "record_id bigint, cycle int, shard int, user_ixs array<bigint>, item_ixs array<bigint>, "
    "is_positive array<boolean>, is_valid array<boolean>"
)
EVAL_RECORDS_SCHEMA = "list_id bigint, user_ix bigint, item_ixs array<bigint>"
RUN_UPDATES_SCHEMA = (
    "update_id bigint, run_id bigint, status string, updated_at timestamp_ntz, test_id string, "
    "dataset_name string, params string"
)
RUN_STEPS_SCHEMA = "run_id bigint, global_step bigint, epoch int, batch_size int, loss double, finished_at timestamp_ntz"
RUN_METRICS_SCHEMA = (
    "metric_id bigint, run_id bigint, name string, value string, unit string, global_step bigint, "
    "logged_at timestamp_ntz, extras array<struct<name:string,value:string>>"
)
RUN_LOG_LINES_SCHEMA = "line_id bigint, run_id bigint, line string"
ORDERS_SCHEMA = "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz"
ORDER_LINES_SCHEMA = "l_orderkey bigint, l_partkey bigint"
LABELLED_VECTORS_SCHEMA = "vec_id bigint, label int, embedding array<float>"

SCHEMAS_BY_TABLE = {
    "app_events": EVENTS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "rec_requests": REQUESTS_SCHEMA,
    "model_users": MODEL_USERS_SCHEMA,
    "model_items": MODEL_ITEMS_SCHEMA,
    "model_layers": MODEL_LAYERS_SCHEMA,
    "train_records": TRAIN_RECORDS_SCHEMA,
    "eval_records": EVAL_RECORDS_SCHEMA,
    "run_updates": RUN_UPDATES_SCHEMA,
    "run_steps": RUN_STEPS_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
    "run_log_lines": RUN_LOG_LINES_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "lineitem": ORDER_LINES_SCHEMA,
    "embeddings": LABELLED_VECTORS_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def check_schema(df: DataFrame, schema: str, table_name: str) -> None:
    """Raise :class:`SchemaError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
