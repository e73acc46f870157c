"""DuckDB reference SQL for the queries in :mod:`tacitrec.queries.records`."""

from tacitrec.queries.shop_sql import (
    EXAMPLES,
    LIST_SLOTS,
    RECORD_SLOTS,
    COMPLETE_RECORDS,
)

MASK_DUPLICATE_ITEMS = f"SELECT list_id, slot, item_ix, kept_slot FROM {LIST_SLOTS} WHERE slot <> kept_slot"

SAMPLING_QUALITY_REPORT = f"""
SELECT cycle, count(*) FILTER (label) AS positives, count(*) FILTER (NOT label) AS negatives,
       count(DISTINCT pair) FILTER (label) AS distinct_positives,
       count(DISTINCT pair) FILTER (NOT label) AS distinct_negatives,
       distinct_positives + distinct_negatives - count(DISTINCT pair) AS conflicts,
       distinct_negatives / nullif(4 * distinct_positives, 0) AS unique_ratio,
       count(*) / count(DISTINCT pair) AS mean_repeats,
       coalesce(unique_ratio > 0.9 AND mean_repeats < 1.1, false) AS passed
FROM (SELECT cycle, label, (user_ix, item_ix) AS pair FROM {EXAMPLES}) GROUP BY cycle
"""

NEGATIVE_REPEAT_HISTOGRAM = f"""
WITH examples AS MATERIALIZED {EXAMPLES},
free_pairs AS (
    SELECT count(label) AS times
    FROM (SELECT * FROM (SELECT DISTINCT user_ix FROM examples), (SELECT DISTINCT item_ix FROM examples))
    LEFT JOIN examples USING (user_ix, item_ix)
    GROUP BY user_ix, item_ix HAVING count(*) FILTER (label) = 0),
totals AS (
    SELECT (SELECT count(DISTINCT cycle) FROM examples)::INT AS cycles, nullif(count(*), 0) AS free, sum(times) AS draws
    FROM free_pairs),
bins AS (
    SELECT unnest(range(cycles + 1))::INT AS times_drawn, cycles, free, least(1, draws / (cycles * free)) AS chance
    FROM totals WHERE cycles > 0)
SELECT times_drawn, count(times) AS pairs, count(times) / free AS observed,
       if(free IS NULL, NULL, factorial(cycles) / (factorial(times_drawn) * factorial(cycles - times_drawn))
           * pow(chance, times_drawn) * pow(1 - chance, cycles - times_drawn)) AS expected
FROM bins LEFT JOIN free_pairs ON least(times, cycles) = times_drawn
GROUP BY times_drawn, cycles, free, chance
"""

REBATCH_RECORDS = f"""
WITH slots AS (
    SELECT *, row_number() OVER (PARTITION BY shard ORDER BY cycle, record_id, pos) - 1 AS place FROM {RECORD_SLOTS}),
batches AS (
    SELECT shard, place // 1024 AS batch_no, list(user_ix ORDER BY place) AS user_ixs,
           list(item_ix ORDER BY place) AS item_ixs, list(label ORDER BY place) AS is_positive,
           list(is_valid ORDER BY place) AS is_valid
    FROM slots GROUP BY shard, batch_no HAVING count(*) = 1024),
steps AS (SELECT *, (row_number() OVER (ORDER BY batch_no, shard) - 1) // 2 AS step FROM batches)
SELECT shard, batch_no, step, user_ixs, item_ixs, is_positive, is_valid FROM steps
QUALIFY count(*) OVER (PARTITION BY step) = 2
"""

UNIFY_RECORD_SCHEMA = f"""
SELECT 'train' AS source, record_id AS source_id, user_ixs, item_ixs, is_positive, is_valid,
       repeat([false], 500) AS is_duplicate
FROM {COMPLETE_RECORDS}
UNION ALL
SELECT 'eval', list_id, list(user_ix), list(item_ix ORDER BY slot), list(false), list(false),
       list(slot <> kept_slot ORDER BY slot)
FROM {LIST_SLOTS} GROUP BY list_id
"""

VALIDATE_RECORDS = """
WITH shapes AS (
    SELECT 'train' AS source, record_id AS source_id, user_ixs, item_ixs, [500, 500, 500, 500] AS expected,
           [len(user_ixs), len(item_ixs), len(is_positive), len(is_valid)] AS lengths,
           [list_count(user_ixs), list_count(item_ixs), list_count(is_positive), list_count(is_valid)] AS filled
    FROM train_records
    UNION ALL
    SELECT 'eval', list_id, [user_ix], item_ixs, [1000], [len(item_ixs)], [list_count(item_ixs)] FROM eval_records)
SELECT source, source_id,
       CASE WHEN list_count(lengths) < len(lengths) THEN 'missing_list'
            WHEN lengths <> expected THEN 'wrong_length'
            WHEN filled <> expected THEN 'null_entry'
            WHEN NOT list_has_all(known_users, user_ixs) THEN 'unknown_user'
            WHEN NOT list_has_all(known_items, item_ixs) THEN 'unknown_item' END AS problem
FROM shapes, (SELECT list(user_ix) AS known_users FROM model_users),
     (SELECT list(item_ix) AS known_items FROM model_items)
WHERE problem IS NOT NULL
"""

DECODE_RECORD_IDS = f"""
SELECT record_id, pos, user_id, item_id, label
FROM {EXAMPLES} LEFT JOIN model_users USING (user_ix) LEFT JOIN model_items USING (item_ix)
"""

MASKED_EMBEDDING_LOOKUP = f"""
SELECT record_id, pos, item_ix, if(is_valid AND vec IS NOT NULL, vec, repeat([0::FLOAT], 16)) AS vec
FROM {RECORD_SLOTS} LEFT JOIN model_items USING (item_ix)
"""

WRITE_NUMERIC_BUFFER = """
SELECT vec_id, label, embedding FROM embeddings
WHERE label IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64
"""
