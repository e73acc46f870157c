"""DuckDB SQL batch queries that reproduce the final results of :mod:`tacitrec.queries.streams`."""

from tacitrec.queries.runs_sql import MINUTE_THROUGHPUT, NUMERIC_METRICS
from tacitrec.queries.serving_sql import ANSWER_REQUESTS, RECOMMEND_ITEMS_FOR_ALL_USERS
from tacitrec.queries.shop_sql import PURCHASES, RATINGS, live_properties

INGEST_EVENT_STREAM = """
SELECT app_name, event_time::DATE AS event_date, count(*) AS events,
       count(*) FILTER (creation_time > event_time + INTERVAL 24 HOURS) AS late_events,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM (SELECT DISTINCT event_id, app_name, event_time, creation_time FROM app_events) GROUP BY ALL
"""

STREAM_USER_HOLDOUTS = f"""
SELECT user_id, item_id, ts, count(*) OVER (PARTITION BY user_id) - 1 AS train_items FROM {RATINGS} QUALIFY is_holdout
"""

STREAM_ENTITY_PROPERTIES = (
    f"SELECT entity_type, entity_id, name, value FROM {live_properties('true')}"
)

STREAM_RECOMMENDATION_REFRESH = f"SELECT * FROM ({RECOMMEND_ITEMS_FOR_ALL_USERS}) SEMI JOIN {PURCHASES} USING (user_id)"

SERVE_REQUEST_STREAM = ANSWER_REQUESTS

SERVE_WITH_LIVE_PURCHASES = ANSWER_REQUESTS

STREAM_THROUGHPUT_WINDOWS = MINUTE_THROUGHPUT

STREAM_THRESHOLD_ALERTS = f"""
SELECT run_id, global_step, value AS hr, logged_at FROM {NUMERIC_METRICS}
WHERE name = 'HR' AND global_step IS NOT NULL AND value >= 0.635
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY global_step, logged_at, metric_id) = 1
"""

STREAM_RUN_STATUS = """
SELECT run_id, status, updated_at, test_id, min(updated_at) OVER (PARTITION BY run_id) AS started_at,
       count(*) FILTER (status = 'failure') OVER (PARTITION BY run_id) AS failures
FROM (SELECT DISTINCT * FROM run_updates)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY updated_at DESC, update_id DESC) = 1
"""
