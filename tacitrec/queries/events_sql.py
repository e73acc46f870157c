"""DuckDB reference SQL for the queries in :mod:`tacitrec.queries.events`."""

from tacitrec.queries.shop_sql import PURCHASES, RATINGS, live_properties, purchases

_IN_FEBRUARY = (
    "event_time >= TIMESTAMP '2025-02-01' AND event_time < TIMESTAMP '2025-03-01'"
)

FIND_EVENTS = f"""
SELECT DISTINCT event_id, event, entity_id, target_entity_id, event_time, creation_time, properties['price'] AS price
FROM app_events
WHERE app_name = 'tickets' AND channel = 'mobile' AND entity_type = 'user' AND target_entity_type = 'item'
  AND event IN ('purchased-event', 'viewed-event') AND {_IN_FEBRUARY}
"""

FOLD_ITEM_PROPERTIES = f"""
SELECT entity_id, name, value, set_at FROM {live_properties("entity_type = 'item'")}
QUALIFY count(*) FILTER (name IN ('category', 'price')) OVER (PARTITION BY entity_id) = 2
"""

FOLD_USER_PROPERTIES_IN_PERIOD = f"""
WITH existing AS (
    SELECT entity_id, max(event_time) AS last_updated FROM app_events
    WHERE app_name = 'tickets' AND entity_type = 'user' AND event IN ('$set', '$unset', '$delete') AND {_IN_FEBRUARY}
    GROUP BY entity_id
    HAVING last(event ORDER BY event_time, event_id) FILTER (event <> '$unset') = '$set')
SELECT entity_id, count(name)::INT AS property_count, max(value) FILTER (name = 'city') AS city,
       max(value) FILTER (name = 'tier') AS tier, last_updated
FROM existing LEFT JOIN {live_properties(f"entity_type = 'user' AND {_IN_FEBRUARY}")} USING (entity_id)
GROUP BY entity_id, last_updated
"""

REJECTED_PURCHASES = """
SELECT DISTINCT event_id, entity_id, target_entity_id,
       CASE WHEN NOT regexp_full_match(entity_id, 'User-[0-9]{1,18}') THEN 'bad_user'
            WHEN target_entity_id IS NULL THEN 'missing_item'
            WHEN NOT regexp_full_match(target_entity_id, 'Event-[0-9]{1,18}') THEN 'bad_item' END AS reason
FROM app_events
WHERE app_name = 'tickets' AND event = 'purchased-event' AND entity_type = 'user' AND target_entity_type = 'item'
  AND reason IS NOT NULL
"""

MERGE_NEW_PURCHASES = f"""
SELECT user_id, item_id, event_id, ts,
       CASE WHEN min(creation_time) OVER (PARTITION BY user_id, item_id) >= TIMESTAMP '2025-03-01' THEN 'inserted'
            WHEN creation_time >= TIMESTAMP '2025-03-01' THEN 'updated' ELSE 'kept' END AS change
FROM {PURCHASES}
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) = 1
"""

ENTITY_COUNTS = f"""
SELECT app_name, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS pairs,
       max(user_items) AS most_items_per_user, max(item_users) AS most_users_per_item
FROM (SELECT *, count(*) OVER (PARTITION BY app_name, user_id) AS user_items,
             count(*) OVER (PARTITION BY app_name, item_id) AS item_users
      FROM (SELECT DISTINCT app_name, user_id, item_id FROM {purchases("true")}))
GROUP BY app_name
"""

PREPARE_RATINGS = f"SELECT * FROM {RATINGS}"

PREPARE_RATING_FILES = r"""
WITH kept AS (
    SELECT line_id, split_part(line, ',', 1)::BIGINT AS user_id, split_part(line, ',', 2)::BIGINT AS item_id,
           rtrim(split_part(line, ',', 4), chr(13))::BIGINT AS epoch_seconds
    FROM rating_lines WHERE regexp_full_match(line, '[0-9]{1,18},[0-9]{1,18},[^,]*,[0-9]{1,18}\r?')
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 20),
firsts AS (
    SELECT *, min(line_id) OVER (PARTITION BY user_id) AS user_first,
           min(line_id) OVER (PARTITION BY item_id) AS item_first
    FROM kept)
SELECT line_id, user_id, item_id, dense_rank() OVER (ORDER BY user_first) - 1 AS user_ix,
       dense_rank() OVER (ORDER BY item_first) - 1 AS item_ix, epoch_seconds,
       row_number() OVER (PARTITION BY user_id ORDER BY epoch_seconds DESC, item_id DESC, line_id DESC) = 1
           AS is_holdout
FROM firsts
"""

ORDER_HISTORY_HOLDOUT = """
WITH pairs AS (
    SELECT o_custkey AS user_id, l_partkey AS item_id, max(o_orderdate) AS ts
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY user_id) - 1 AS train_items FROM pairs
QUALIFY train_items > 0 AND row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id DESC) = 1
"""

LOOKUP_LANDED_EVENTS = """
SELECT DISTINCT lookup, event_id, app_name, channel, event, entity_id, target_entity_id, event_time, creation_time
FROM (SELECT *, event = 'purchased-event' AND entity_type = 'user' AND target_entity_type = 'item' AS is_bought,
             unnest([
    CASE WHEN app_name = 'tickets' AND event_time::DATE = DATE '2025-02-14' THEN 'day' END,
    CASE WHEN app_name = 'snacks' AND channel = 'mobile' AND event_time >= TIMESTAMP '2025-01-30 18:00:00'
              AND event_time < TIMESTAMP '2025-03-02 06:00:00' THEN 'period' END,
    CASE WHEN app_name = 'tickets' AND is_bought AND entity_id = 'User-7' THEN 'entity' END,
    CASE WHEN app_name = 'snacks' AND is_bought AND target_entity_id = 'Event-1' THEN 'target' END]) AS lookup
      FROM app_events)
WHERE lookup IS NOT NULL
"""
