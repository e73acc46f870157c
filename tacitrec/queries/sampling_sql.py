"""DuckDB SQL equivalents of the queries in :mod:`tacitrec.queries.sampling` that involve no randomness."""

from tacitrec.queries.shop_sql import RATINGS, ratings


def _with_negatives(app_name: str) -> str:
    return f"""
WITH ratings AS MATERIALIZED {ratings(app_name)},
positives AS (SELECT * FROM ratings WHERE NOT is_holdout),
negatives AS (
    SELECT user_ix, row_number() OVER (PARTITION BY user_ix ORDER BY item_ix) - 1 AS rank, item_ix,
           count(*) OVER (PARTITION BY user_ix) AS negatives
    FROM (SELECT * FROM (SELECT DISTINCT user_ix FROM ratings), (SELECT DISTINCT item_ix FROM ratings)
          EXCEPT SELECT user_ix, item_ix FROM positives))"""


USER_SEGMENT_BOUNDS = f"""
WITH ratings AS MATERIALIZED {RATINGS}
SELECT user_ix, min(number) - 1 AS lo, max(number) AS hi, count(*) AS positives,
       (SELECT count(DISTINCT item_ix) FROM ratings) - count(*) AS negatives
FROM (SELECT user_ix, row_number() OVER (ORDER BY user_ix, item_ix) AS number FROM ratings WHERE NOT is_holdout)
GROUP BY user_ix
"""

NEGATIVE_TALLY = f"""{_with_negatives("tickets")},
tallies AS (
    SELECT p.user_ix, p.item_ix, coalesce(n.rank + 1, 0) AS tally
    FROM positives p ASOF LEFT JOIN negatives n ON p.user_ix = n.user_ix AND p.item_ix > n.item_ix)
SELECT user_ix, item_ix, tally - lag(tally, 1, 0) OVER (PARTITION BY user_ix ORDER BY item_ix) AS gap, tally
FROM tallies
"""

NEGATIVE_RANK_LOOKUP = f"""{_with_negatives("tickets")},
asked AS (
    SELECT user_ix, item_ix AS positive_ix, (user_id + item_id) % negatives AS rank
    FROM positives JOIN (SELECT DISTINCT user_ix, negatives FROM negatives) USING (user_ix))
SELECT user_ix, positive_ix, rank, item_ix AS negative_ix FROM asked JOIN negatives USING (user_ix, rank)
"""

NEGATIVE_TABLE = f"{_with_negatives('snacks')} SELECT * FROM negatives"

DATASET_SUMMARY = f"""
WITH sizes AS (
    SELECT devices, users, items, train_positives, 5 * train_positives AS train_elements,
           1000 * users AS eval_elements, ceil(1024 / devices)::INT AS train_batch_size,
           (ceil(1024 / devices / 1000) * 1000)::INT AS eval_batch_size
    FROM (SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
                 count(*) FILTER (NOT is_holdout) AS train_positives FROM {RATINGS}),
         (VALUES (1), (2), (8)) AS counts(devices))
SELECT *, (ceil(ceil(train_elements / train_batch_size) / devices) * devices)::BIGINT AS train_batches,
       (ceil(ceil(eval_elements / eval_batch_size) / devices) * devices)::BIGINT AS eval_batches,
       train_batches // devices AS train_steps, eval_batches // devices AS eval_steps
FROM sizes
"""

BALANCED_SHARDS = """
WITH lines AS (
    SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS number, least(8, count(*) OVER ()) AS shards
    FROM rating_lines),
blocks AS (
    SELECT line_id, shards, number // (1000 * shards) AS block, number % (1000 * shards) AS place,
           count(*) OVER (PARTITION BY number // (1000 * shards)) AS size
    FROM lines)
SELECT block, shard::INT AS shard, count(*) AS row_count, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM blocks JOIN range(8) AS every(shard) ON place >= shard * size // shards AND place < (shard + 1) * size // shards
GROUP BY ALL
"""
