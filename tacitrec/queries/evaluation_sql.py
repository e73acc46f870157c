"""DuckDB reference SQL for the queries in :mod:`tacitrec.queries.evaluation` that do not use random sampling."""

from tacitrec.queries.shop_sql import (
    ALL_LOGITS,
    EXAMPLES,
    NDCG_GAIN,
    LIST_SLOTS,
    PURCHASES,
    RATINGS,
    SCORE,
    COMPLETE_RECORDS,
    cross_entropy,
    with_logits,
)

_PURCHASED_VECTORS = f"""
SELECT user_id, item_id, user_ix, item_ix, u.vec AS user_vec, i.vec AS item_vec,
       u.vec IS NOT NULL AND i.vec IS NOT NULL AS is_known
FROM (SELECT DISTINCT user_id, item_id FROM {PURCHASES})
LEFT JOIN model_users u USING (user_id) LEFT JOIN model_items i USING (item_id)
"""

_USABLE_SLOTS = f"""
SELECT list_id, user_ix, slot, slot <> kept_slot AS is_duplicate, u.vec AS user_vec, i.vec AS item_vec
FROM {LIST_SLOTS} JOIN model_users u USING (user_ix) JOIN model_items i USING (item_ix)
QUALIFY count(*) OVER (PARTITION BY list_id) = 1000 AND count(*) FILTER (is_duplicate) OVER (PARTITION BY list_id) < 999
"""

_LIST_RANKS = f"""(
    SELECT list_id, user_ix, positive_logit,
           count(*) FILTER (slot < 999 AND logit >= positive_logit)::INT AS position,
           count(*) FILTER (slot < 999 AND logit >= positive_logit AND NOT is_duplicate)::INT AS position_deduped,
           sum({cross_entropy("slot = 999")} * if(slot = 999, 1, 4 / 999)) / 5 AS loss
    FROM (SELECT *, max(logit) FILTER (slot = 999) OVER (PARTITION BY list_id) AS positive_logit
          FROM {with_logits(_USABLE_SLOTS)})
    GROUP BY ALL)"""

_RANKS_BY_DEDUP_MODE = f"""(
    SELECT drop_duplicates, if(drop_duplicates, position_deduped, position) AS position, loss
    FROM (VALUES (false), (true)) AS ways(drop_duplicates) LEFT JOIN {_LIST_RANKS} ON true)"""

_USABLE_EXAMPLES = f"""
SELECT record_id, label, u.vec AS user_vec, i.vec AS item_vec
FROM {EXAMPLES} JOIN model_users u USING (user_ix) JOIN model_items i USING (item_ix)
"""

EMBEDDING_LOOKUP = f"""
SELECT user_id, item_id, user_ix, item_ix,
       if(is_known, [user_vec[place]::DOUBLE * item_vec[place] FOR place IN range(1, 9)], NULL) AS mf_vector,
       if(is_known, (user_vec[9:16] || item_vec[9:16])::DOUBLE[], NULL) AS mlp_vector
FROM ({_PURCHASED_VECTORS})
"""

SCORE_PAIRS = f"""
SELECT user_id, item_id, logit, {SCORE} AS score, (logit > 0)::INT AS class_id FROM {with_logits(_PURCHASED_VECTORS)}
"""

RECORD_TRAINING_LOSS = f"""
SELECT record_id, cycle, count(loss)::INT AS examples, coalesce(avg(loss), 0) AS mean_loss,
       coalesce(sum(loss), 0) / 500 AS batch_loss
FROM {COMPLETE_RECORDS}
LEFT JOIN (SELECT record_id, {cross_entropy("label")} AS loss FROM {with_logits(_USABLE_EXAMPLES)}) USING (record_id)
GROUP BY ALL
"""

POSITIVE_RANKS = f"SELECT * EXCLUDE (loss), position < 10 AS hit, {NDCG_GAIN} AS ndcg FROM {_LIST_RANKS}"

HIT_RATE_BY_CUTOFF = f"""
SELECT k::INT AS k, drop_duplicates, count(*) FILTER (position < k) AS hits, avg((position < k)::INT) AS hr,
       avg((position < k)::INT * ln(2) / ln(position + 2)) AS ndcg
FROM {_RANKS_BY_DEDUP_MODE}, range(1, 21) AS cutoffs(k) GROUP BY k, drop_duplicates
"""

EVALUATE_STORED_MODEL = f"""
SELECT drop_duplicates, count(position) AS lists, avg((position < 10)::INT) AS hr,
       avg({NDCG_GAIN}) FILTER (position IS NOT NULL) AS ndcg, avg(loss) AS loss
FROM {_RANKS_BY_DEDUP_MODE} GROUP BY drop_duplicates
"""

FULL_CATALOG_EVALUATION = f"""
WITH logits AS (
    SELECT user_id, logit, is_holdout,
           max(logit) FILTER (is_holdout) OVER (PARTITION BY user_id) AS holdout_logit,
           max(item_id) FILTER (is_holdout) OVER (PARTITION BY user_id) AS holdout_id
    FROM {ALL_LOGITS} LEFT JOIN (SELECT user_id, item_id, is_holdout FROM {RATINGS}) USING (user_id, item_id)),
ranks AS (
    SELECT user_id, holdout_id AS item_id, count(*) FILTER (is_holdout IS NULL) AS rivals,
           count(*) FILTER (is_holdout IS NULL AND logit >= holdout_logit) AS position
    FROM logits WHERE holdout_id IS NOT NULL GROUP BY ALL)
SELECT *, position < 10 AS hit, {NDCG_GAIN} AS ndcg FROM ranks
"""

MODEL_COVERAGE_BY_DAY = f"""
SELECT ts::DATE AS day, count(*) AS purchases, count(*) FILTER (NOT knows_user) AS by_unknown_users,
       count(*) FILTER (NOT knows_item) AS of_unknown_items, avg((knows_user AND knows_item)::INT) AS covered_share
FROM (SELECT DISTINCT event_id, ts, user_id IN (SELECT user_id FROM model_users) AS knows_user,
             item_id IN (SELECT item_id FROM model_items) AS knows_item
      FROM {PURCHASES})
GROUP BY ALL
"""
