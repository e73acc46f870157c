"""DuckDB SQL equivalents of the queries in :mod:`tacitrec.queries.runs`."""

NUMERIC_METRICS = r"""(
    SELECT DISTINCT * REPLACE (try_cast(value AS DOUBLE) AS value) FROM run_metrics
    WHERE regexp_full_match(value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(value AS DOUBLE)))"""

_LATEST_METRICS = f"""(
    SELECT run_id, name, global_step, last(value ORDER BY logged_at, metric_id) AS value
    FROM {NUMERIC_METRICS} WHERE global_step IS NOT NULL GROUP BY ALL)"""

_FIRST_REPORTS = """(
    SELECT * FROM run_steps QUALIFY row_number() OVER (PARTITION BY run_id, global_step ORDER BY finished_at) = 1)"""

_CURRENT_RUNS = """(
    SELECT * FROM run_updates
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY updated_at DESC, update_id DESC) = 1)"""

_IS_NUMBER = "kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_IS_LONG = "(kind IN ('BIGINT', 'UBIGINT') AND try_cast(source AS BIGINT) IS NOT NULL)"


def _members(relation: str, key_col: str, json_col: str) -> str:
    """Build a subquery that explodes JSON objects into top-level members, keeping the last of any duplicate keys."""
    return f"""(
    SELECT {key_col}, member.key AS name, member.type AS kind, member.value::VARCHAR AS source
    FROM (SELECT {key_col}, if(try(json_type({json_col})) = 'OBJECT', {json_col}, '{{}}') AS document FROM {relation}),
         json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY {key_col}, member.key ORDER BY member.id DESC) = 1)"""


def _rate(examples: str, start: str, end: str) -> str:
    return f"if({end} > {start}, {examples} / ((epoch_us({end}) - epoch_us({start})) / 1e6), NULL)"


_PARAMETERS = _members(_CURRENT_RUNS, "run_id", "params")

WRITE_METRIC_LOG = f"""
SELECT metric_id, run_id, name, value, unit, global_step, strftime(logged_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS logged_text,
       coalesce(list_sort(extras), []) AS extras
FROM {NUMERIC_METRICS}
"""

WRITE_RUN_INFO = f"""
SELECT run_id, name, row_number() OVER (PARTITION BY run_id ORDER BY name)::INT AS position,
       CASE WHEN kind = 'VARCHAR' THEN source ->> '$' WHEN kind = 'NULL' THEN 'None'
            WHEN kind IN ('ARRAY', 'OBJECT') THEN source END AS string_value,
       if({_IS_LONG}, try_cast(source AS BIGINT), NULL) AS long_value,
       if({_IS_NUMBER} AND NOT {_IS_LONG}, try_cast(source AS DOUBLE), NULL) AS float_value,
       CASE source WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS bool_value
FROM {_PARAMETERS}
"""

PARSE_RUN_LOG = r"""
WITH matches AS (
    SELECT line_id, run_id, unnest(regexp_extract(
        trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        '(?s)^(?:RAW_)?:::MLPv0*(\d+)\.0*(\d+)\.0*(\d+) (\w+) (\d+\.\d+) \((.+):(\d+)\) (\w+)(?:: (.*))?$',
        ['major', 'minor', 'patch', 'benchmark', 'time_text', 'call_file', 'call_line', 'tag', 'value']))
    FROM run_log_lines)
SELECT line_id, run_id, concat_ws('.', major, minor, patch) AS version, benchmark, time_text, call_file, call_line,
       tag, coalesce(value, '') AS value
FROM matches WHERE tag <> ''
"""

REWRITE_RUN_LOG = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY line_id) AS line_no, line_id,
       concat_ws(' ', ':::MLPv' || version, benchmark, time_text, '(' || call_file || ':' || call_line || ')', tag)
           || if(value = '', '', ': ' || value) AS line
FROM ({PARSE_RUN_LOG})
"""

LOGGED_TIME_TO_TARGET = f"""
WITH marks AS MATERIALIZED (SELECT *, time_text::DOUBLE AS moment FROM ({PARSE_RUN_LOG})),
figures AS (
    SELECT run_id, line_id, tag, moment,
           max(try_cast(source AS DOUBLE)) FILTER (name = 'value' AND {_IS_NUMBER}) AS figure,
           max(try_cast(source AS BIGINT)) FILTER (name = 'epoch' AND {_IS_LONG}) AS epoch
    FROM marks JOIN {_members("marks", "line_id", "value")} USING (line_id)
    GROUP BY ALL HAVING figure IS NOT NULL AND epoch IS NOT NULL),
starts AS (SELECT run_id, min(moment) AS started FROM marks WHERE tag = 'run_start' GROUP BY run_id),
targets AS (SELECT run_id, arg_min(figure, line_id) AS target FROM figures WHERE tag = 'eval_target' GROUP BY run_id),
reached AS (
    SELECT run_id, epoch, figure, moment FROM figures JOIN targets USING (run_id)
    WHERE tag = 'eval_accuracy' AND figure >= target
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_id) = 1)
SELECT run_id, target, epoch, figure AS accuracy, moment - started AS seconds
FROM starts LEFT JOIN targets USING (run_id) LEFT JOIN reached USING (run_id)
"""


def _rates_at_marks(interval_condition: str, columns: str) -> str:
    return f"""
WITH RECURSIVE reports AS MATERIALIZED (SELECT * FROM {_FIRST_REPORTS} WHERE global_step > 5),
marks AS (
    SELECT run_id, min(global_step) AS global_step, arg_min(finished_at, global_step) AS marked_at
    FROM reports GROUP BY run_id
    UNION ALL
    SELECT run_id, min(reports.global_step), arg_min(finished_at, reports.global_step)
    FROM marks JOIN reports USING (run_id) WHERE reports.global_step > marks.global_step AND {interval_condition} GROUP BY run_id),
intervals AS (
    SELECT *, lag(global_step) OVER run AS previous_step, lag(finished_at) OVER run AS previous_time,
           first(global_step) OVER run AS first_step, first(finished_at) OVER run AS first_time
    FROM marks JOIN reports USING (run_id, global_step) WINDOW run AS (PARTITION BY run_id ORDER BY global_step))
SELECT {columns},
       {_rate("batch_size * (global_step - previous_step)", "previous_time", "finished_at")} AS current_rate,
       {_rate("batch_size * (global_step - first_step)", "first_time", "finished_at")} AS average_rate
FROM intervals WHERE previous_step IS NOT NULL
"""


STEP_THROUGHPUT = _rates_at_marks(
    "reports.global_step >= marks.global_step + 100", "run_id, global_step"
)

TIMED_THROUGHPUT = _rates_at_marks(
    "finished_at >= marked_at + INTERVAL 5 SECONDS", "run_id, global_step, finished_at"
)

MINUTE_THROUGHPUT = """
SELECT run_id, date_trunc('minute', finished_at) AS minute_start, count(*) AS steps,
       sum(batch_size)::BIGINT AS examples, sum(batch_size) / 60 AS examples_per_second
FROM (SELECT DISTINCT run_id, global_step, finished_at, batch_size FROM run_steps WHERE global_step > 5) GROUP BY ALL
"""

EPOCH_REPORT = f"""
WITH epochs AS (
    SELECT run_id, epoch, count(*) AS steps, max(global_step) AS last_step,
           avg(loss) FILTER (isfinite(loss)) AS train_loss
    FROM {_FIRST_REPORTS} GROUP BY ALL)
SELECT epochs.*, max(value) FILTER (name = 'HR') AS hr, max(value) FILTER (name = 'NDCG') AS ndcg,
       max(value) FILTER (name = 'loss') AS eval_loss
FROM epochs LEFT JOIN {_LATEST_METRICS} AS standing ON standing.run_id = epochs.run_id AND global_step = last_step
GROUP BY ALL
"""

RUN_FINAL_STATS = f"""
WITH reports AS (
    SELECT *, epoch = max(epoch) OVER (PARTITION BY run_id) AS in_last_epoch,
           global_step = 1 OR (global_step > 0 AND global_step % 100 = 0) AS is_mark
    FROM {_FIRST_REPORTS}),
runs AS (
    SELECT run_id, avg(loss) FILTER (in_last_epoch AND isfinite(loss)) AS loss, max(finished_at) AS finish_time,
           count(*) FILTER (is_mark) AS marks, arg_max(batch_size, global_step) FILTER (is_mark) AS batch_size,
           arg_min(finished_at, global_step) FILTER (is_mark) AS lowest,
           arg_max(finished_at, global_step) FILTER (is_mark) AS highest
    FROM reports GROUP BY run_id),
evaluations AS (
    SELECT run_id, arg_max(value, global_step) FILTER (name = 'loss') AS eval_loss,
           arg_max(value, global_step) FILTER (name = 'HR') AS eval_hit_rate
    FROM {_LATEST_METRICS} GROUP BY run_id)
SELECT run_id, loss, eval_loss, eval_hit_rate, finish_time,
       {_rate("(marks - 1) * 100 * batch_size", "lowest", "highest")} AS avg_exp_per_second
FROM runs LEFT JOIN evaluations USING (run_id)
"""

FIRST_EPOCH_OVER_THRESHOLD = f"""
WITH thresholds AS (
    SELECT run_id, source::DOUBLE AS threshold FROM {_PARAMETERS} WHERE name = 'hr_threshold' AND {_IS_NUMBER}),
evaluations AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY global_step) AS number FROM {_LATEST_METRICS} WHERE name = 'HR')
SELECT run_id, threshold, count(number) AS evaluations, min(number) FILTER (value >= threshold) AS stop_evaluation,
       min(global_step) FILTER (value >= threshold) AS stop_step,
       arg_min(value, number) FILTER (value >= threshold) AS stop_hr
FROM (SELECT DISTINCT run_id FROM run_updates) LEFT JOIN thresholds USING (run_id) LEFT JOIN evaluations USING (run_id)
GROUP BY run_id, threshold
"""

BENCHMARK_BAND_REPORT = f"""
WITH runs AS (
    SELECT test_id, hr,
           if(run_id IN (SELECT run_id FROM {_PARAMETERS} WHERE name = 'early_stopping' AND source = 'true'),
              0.63, 0.61) AS low
    FROM {_CURRENT_RUNS}
    JOIN (SELECT run_id, arg_max(value, global_step) AS hr FROM {_LATEST_METRICS} WHERE name = 'HR' GROUP BY run_id)
    USING (run_id)
    WHERE status = 'success' AND test_id IS NOT NULL)
SELECT test_id, count(*) AS runs, count(*) FILTER (hr < low) AS below_band,
       count(*) FILTER (hr BETWEEN low AND 0.64) AS in_band, count(*) FILTER (hr > 0.64) AS above_band,
       avg(hr) AS mean_hr
FROM runs GROUP BY test_id
"""
