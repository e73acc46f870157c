"""DuckDB SQL equivalents of the exact queries in :mod:`tacitrec.queries.serving`, scoring every user-item pair."""

from tacitrec.queries.events_sql import FOLD_ITEM_PROPERTIES
from tacitrec.queries.shop_sql import ALL_LOGITS, PURCHASES, SCORE

_REQUESTS = """(
    SELECT DISTINCT request_id, num, requested_at, coalesce(user_id, item_id) AS subject_id,
           CASE WHEN user_id IS NOT NULL THEN 'user' WHEN item_id IS NOT NULL THEN 'item' END AS subject_type
    FROM rec_requests)"""

_UNPURCHASED_PAIRS = (
    f"(SELECT * FROM {ALL_LOGITS} ANTI JOIN {PURCHASES} USING (user_id, item_id))"
)

_WITH_CANDIDATES = f"""
WITH pairs AS MATERIALIZED (
    SELECT * FROM {ALL_LOGITS}
    LEFT JOIN (SELECT user_id, item_id, min(creation_time) AS stored_at FROM {PURCHASES} GROUP BY ALL)
    USING (user_id, item_id)),
candidates AS (
    SELECT 'user' AS subject_type, user_id AS subject_id, item_id AS target, item_ix AS target_ix, logit, stored_at
    FROM pairs
    UNION ALL
    SELECT 'item', item_id, user_id, user_ix, logit, stored_at FROM pairs)"""


def _position(partition_col: str, tiebreak_col: str) -> str:
    return f"row_number() OVER (PARTITION BY {partition_col} ORDER BY logit DESC, {tiebreak_col} DESC)::INT AS position"


SEEN_TARGETS_FOR_REQUESTS = f"""
SELECT subject_type, subject_id, target, count(DISTINCT event_id) AS purchases, max(ts) AS last_at
FROM (SELECT 'user' AS subject_type, user_id AS subject_id, item_id AS target, event_id, ts FROM {PURCHASES}
      UNION ALL
      SELECT 'item', item_id, user_id, event_id, ts FROM {PURCHASES})
SEMI JOIN {_REQUESTS} USING (subject_type, subject_id)
GROUP BY ALL
"""

ROUTE_REQUESTS = f"""{_WITH_CANDIDATES},
subjects AS (
    SELECT subject_type, subject_id, count(*) FILTER (stored_at IS NULL) AS unlinked FROM candidates GROUP BY ALL)
SELECT request_id,
       CASE subject_type WHEN 'user' THEN 'user_to_items' WHEN 'item' THEN 'item_to_users' END AS direction,
       CASE WHEN subject_id IS NULL THEN 'no_subject' WHEN num IS NULL THEN 'no_num'
            WHEN unlinked IS NULL THEN 'unknown_subject' ELSE 'ok' END AS status,
       if(status = 'ok', unlinked, NULL) AS candidates,
       if(status = 'ok', greatest(least(unlinked, num), 0), NULL) AS answers
FROM {_REQUESTS} LEFT JOIN subjects USING (subject_type, subject_id)
"""

ANSWER_REQUESTS = f"""{_WITH_CANDIDATES}
SELECT request_id, {_position("request_id", "target_ix")}, target, {SCORE} AS score
FROM {_REQUESTS} JOIN candidates USING (subject_type, subject_id)
WHERE stored_at IS NULL QUALIFY position <= num
"""

REPLAY_REQUESTS_AS_OF = f"""{_WITH_CANDIDATES}
SELECT request_id, {_position("request_id", "target_ix")}, target, {SCORE} AS score,
       stored_at IS NOT NULL AS bought_later
FROM {_REQUESTS} JOIN candidates USING (subject_type, subject_id)
WHERE stored_at IS NULL OR stored_at > requested_at QUALIFY position <= num
"""

RECOMMEND_ITEMS_FOR_ALL_USERS = f"""
SELECT user_id, {_position("user_id", "item_ix")}, item_id, {SCORE} AS score FROM {_UNPURCHASED_PAIRS} QUALIFY position <= 10
"""

RECOMMEND_USERS_FOR_ALL_ITEMS = f"""
SELECT item_id, {_position("item_id", "user_ix")}, user_id, {SCORE} AS score FROM {_UNPURCHASED_PAIRS} QUALIFY position <= 10
"""

RECOMMEND_LISTED_ITEMS = f"""
WITH listed AS (
    SELECT entity_id, max(value) FILTER (name = 'category') AS category, max(value) FILTER (name = 'price') AS price
    FROM ({FOLD_ITEM_PROPERTIES}) GROUP BY entity_id)
SELECT user_id, {_position("user_id", "item_ix")}, item_id, {SCORE} AS score, category, price
FROM {_UNPURCHASED_PAIRS} JOIN listed ON entity_id = 'Event-' || item_id QUALIFY position <= 10
"""
