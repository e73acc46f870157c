"""DuckDB subqueries and expressions shared across the SQL queries."""


def purchases(app_condition: str = "app_name = 'tickets'") -> str:
    """Build a subquery for the purchases of the apps matching ``app_condition``."""
    return f"""(
    SELECT app_name, event_id, creation_time, event_time AS ts,
           try_cast(substr(entity_id, 6) AS BIGINT) AS user_id,
           try_cast(substr(target_entity_id, 7) AS BIGINT) AS item_id
    FROM app_events
    WHERE {app_condition} AND event = 'purchased-event' AND entity_type = 'user' AND target_entity_type = 'item'
      AND regexp_full_match(entity_id, 'User-[0-9]{{1,18}}')
      AND regexp_full_match(target_entity_id, 'Event-[0-9]{{1,18}}'))"""


def ratings(app_name: str) -> str:
    """Build a subquery for an app's indexed ratings, split into training and holdout sets."""
    return f"""(
    WITH pairs AS (
        SELECT user_id, item_id, max(ts) AS ts FROM {purchases(f"app_name = '{app_name}'")} GROUP BY ALL),
    kept AS (SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY user_id) >= 2),
    firsts AS (
        SELECT *, min(ts) OVER (PARTITION BY user_id) AS user_first, min(ts) OVER (PARTITION BY item_id) AS item_first
        FROM kept)
    SELECT user_id, item_id,
           dense_rank() OVER (ORDER BY user_first, user_id) - 1 AS user_ix,
           dense_rank() OVER (ORDER BY item_first, item_id) - 1 AS item_ix,
           1 AS rating, ts,
           row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id DESC) = 1 AS is_holdout
    FROM firsts)"""


def _layer(layer_no: int, inputs: list[str], units: int) -> list[str]:
    def build_weighted_sum(unit: int) -> str:
        terms = [
            f"{value} * kernel_{layer_no}[{row}][{unit}]"
            for row, value in enumerate(inputs, 1)
        ]
        return " + ".join([*terms, f"bias_{layer_no}[{unit}]"])

    return [build_weighted_sum(unit) for unit in range(1, units + 1)]


def with_logits(pairs_sql: str) -> str:
    """Add the stored model's ``logit`` to a query with ``user_vec`` and ``item_vec`` columns."""
    subquery = f"({pairs_sql})"
    inputs = [
        f"{side}_vec[{i}]::DOUBLE" for side in ("user", "item") for i in range(9, 17)
    ]
    products = [f"user_vec[{i}]::DOUBLE * item_vec[{i}]" for i in range(1, 9)]
    for layer_no, units in enumerate((8, 4, 2, 1), 1):
        if layer_no < 4:
            sums, inputs = _layer(layer_no, inputs, units), [
                f"hidden_{layer_no}_{n}" for n in range(units)
            ]
            columns = ", ".join(
                f"greatest(0, {expr}) AS {name}"
                for expr, name in zip(sums, inputs, strict=True)
            )
        else:
            columns = f"{_layer(layer_no, products + inputs, units)[0]} AS logit"
        layer = f"SELECT kernel AS kernel_{layer_no}, bias AS bias_{layer_no} FROM model_layers WHERE layer_no = {layer_no}"
        subquery = f"(SELECT below.*, {columns} FROM {subquery} AS below, ({layer}))"
    return subquery


def cross_entropy(is_positive: str) -> str:
    """Build the binary cross-entropy expression for the ``logit`` column and a boolean label."""
    return f"(greatest(if({is_positive}, -logit, logit), 0) + ln(1 + exp(-abs(logit))))"


def live_properties(condition: str) -> str:
    """Build a subquery for the properties still set after the ticket app's property events matching ``condition``."""
    return f"""(
    WITH edits AS (
        SELECT *, (event_time, event_id) AS stamp FROM app_events
        WHERE app_name = 'tickets' AND event IN ('$set', '$unset', '$delete') AND {condition}),
    keys AS (
        SELECT entity_type, entity_id, event, stamp, event_time AS set_at,
               unnest(map_keys(properties)) AS name, unnest(map_values(properties)) AS value
        FROM edits),
    latest AS (
        SELECT * FROM keys
        QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, name ORDER BY stamp DESC) = 1)
    SELECT entity_type, entity_id, name, value, set_at FROM latest
    WHERE event = '$set' AND NOT EXISTS (
        SELECT 1 FROM edits
        WHERE edits.event = '$delete' AND edits.entity_type = latest.entity_type
          AND edits.entity_id = latest.entity_id AND edits.stamp > latest.stamp))"""


PURCHASES = purchases()
RATINGS = ratings("tickets")
SCORE = "1 / (1 + exp(-logit))"
NDCG_GAIN = "if(position < 10, ln(2) / ln(position + 2), 0)"

COMPLETE_RECORDS = """(
    SELECT * FROM train_records
    WHERE [len(user_ixs), len(item_ixs), len(is_positive), len(is_valid)] = [500, 500, 500, 500]
      AND list_count(user_ixs) + list_count(item_ixs) + list_count(is_positive) + list_count(is_valid) = 2000)"""

RECORD_SLOTS = f"""(
    SELECT record_id, cycle, shard, unnest(range(500))::INT AS pos, unnest(user_ixs) AS user_ix,
           unnest(item_ixs) AS item_ix, unnest(is_positive) AS label, unnest(is_valid) AS is_valid
    FROM {COMPLETE_RECORDS})"""

EXAMPLES = f"(SELECT * FROM {RECORD_SLOTS} WHERE is_valid)"

LIST_SLOTS = """(
    SELECT *, if(item_ix = positive_ix, 999, min(slot) OVER (PARTITION BY list_id, item_ix)) AS kept_slot
    FROM (
        SELECT list_id, user_ix, item_ixs[1000] AS positive_ix, unnest(range(1000))::INT AS slot,
               unnest(item_ixs) AS item_ix
        FROM eval_records WHERE len(item_ixs) = 1000 AND list_count(item_ixs) = 1000))"""

ALL_LOGITS = f"""(
    SELECT user_id, user_ix, item_id, item_ix, logit
    FROM {with_logits('''SELECT user_id, user_ix, item_id, item_ix, u.vec AS user_vec, i.vec AS item_vec
                    FROM model_users u, model_items i''')})"""
