"""Test that exact training matches the reference algorithm and trained models perform well on holdout data."""

import json
import math

import numpy as np
import pytest
from tacitrec.queries import serving, training
from tacitrec.queries.events_sql import PREPARE_RATING_FILES
from tacitrec.queries.shop_sql import EXAMPLES, RATINGS
from tests.comparison import with_query_result, run_sql, fetch_sql_row
from tests.ticket_facts import TicketGroundTruth

STORED_WEIGHTS_SQL = """
    SELECT tensor, row_no, generate_subscripts(vec, 1) - 1 AS col_no, unnest(vec)::DOUBLE AS weight FROM (
        SELECT 'user' AS tensor, user_ix AS row_no, vec FROM model_users
        UNION ALL SELECT 'item', item_ix, vec FROM model_items
        UNION ALL SELECT 'kernel_' || layer_no, generate_subscripts(kernel, 1) - 1, unnest(kernel) FROM model_layers
        UNION ALL SELECT 'bias_' || layer_no, 0, bias FROM model_layers)"""
VALID_EXAMPLES_SQL = f"FROM {EXAMPLES} SEMI JOIN model_users USING (user_ix) SEMI JOIN model_items USING (item_ix)"
KNOWN_POSITIVES_SQL = f"""
    SELECT model_users.user_ix, model_items.item_ix
    FROM {RATINGS} JOIN model_users USING (user_id) JOIN model_items USING (item_id) WHERE NOT is_holdout"""
VALID_EVAL_LISTS_SQL = """
    FROM eval_records SEMI JOIN model_users USING (user_ix)
    WHERE len(item_ixs) = 1000 AND list_count(item_ixs) = 1000 AND list_unique(item_ixs) > 1
      AND list_has_all((SELECT list(item_ix) FROM model_items), item_ixs)"""


@pytest.fixture(scope="module")
def facts(data_dir):
    return TicketGroundTruth.of(data_dir)


def sorted_rows(result):
    return sorted(tuple(row.values()) for row in result.to_pylist())


@with_query_result(training.initial_weights)
def test_initial_weights_are_uniform_within_their_bounds(result, facts):
    shapes = {
        "user": (facts.users, 16),
        "item": (facts.items, 16),
        "kernel_1": (16, 8),
        "kernel_2": (8, 4),
    }
    shapes |= {"kernel_3": (4, 2), "kernel_4": (10, 1)}
    weights = result.to_pandas()
    assert (
        weights[weights.tensor.str.startswith("bias")][
            ["bound", "weight"]
        ].values.tolist()
        == [[0, 0]] * 15
    )
    for name, shape in shapes.items():
        rows = weights[weights.tensor == name]
        assert len(rows) == math.prod(shape)
        np.testing.assert_allclose(
            rows.bound, math.sqrt(3 / 10 if name == "kernel_4" else 6 / sum(shape))
        )
        normalized = rows.weight / rows.bound
        assert normalized.abs().max() <= 1
        assert abs(normalized.mean()) < 3 / math.sqrt(len(rows))
        assert abs((normalized**2).mean() - 1 / 3) < 1.5 / math.sqrt(len(rows))


def test_model_beats_popularity_baseline_on_large_dataset(spark, large_data_dir):
    final_metrics = training.train_and_publish(spark, large_data_dir).tail(1)[0]
    baseline_hr, baseline_ndcg = TicketGroundTruth.of(
        large_data_dir
    ).popularity_measures()
    assert (
        final_metrics["hr"] > 1.15 * baseline_hr
        and final_metrics["ndcg"] > 1.15 * baseline_ndcg
    )


@with_query_result(training.train_with_compliance_log)
def test_compliance_log_records_events_in_order(result):
    entries = result.sort_by("line_no").to_pandas()
    assert (
        entries.line_no.tolist() == list(range(1, len(entries) + 1))
        and entries.seconds.is_monotonic_increasing
    )
    assert (entries.occurrence == entries.groupby("tag").cumcount()).all()
    epoch_tags = [
        "train_epoch",
        "eval_start",
        "eval_target",
        "eval_accuracy",
        "eval_hp_num_neg",
        "eval_stop",
    ]
    assert [*entries.tag[:2], *entries.tag[11:]] == [
        "run_start",
        "train_loop",
        *epoch_tags * 5,
        "run_stop",
        "run_final",
    ]
    latest_by_tag = {
        tag: json.loads(value)
        for tag, value in zip(entries.tag, entries.value, strict=True)
        if value
    }
    assert (
        latest_by_tag["model_hp_mlp_layer_sizes"],
        latest_by_tag["input_batch_size"],
    ) == ([16, 8, 4, 2], 1024)
    assert [
        latest_by_tag[f"opt_hp_Adam_{name}"] for name in ("beta1", "beta2", "epsilon")
    ] == [0.9, 0.999, 1e-8]
    assert (latest_by_tag["eval_hp_num_neg"], latest_by_tag["run_stop"]) == (
        {"epoch": 4, "value": 999},
        {"success": False},
    )


@with_query_result(training.tune_and_publish_best)
def test_only_the_best_of_four_models_is_published(result, facts):
    rows = sorted_rows(result)
    assert [row[:5] for row in rows] == [
        (
            factors,
            num_negatives,
            (facts.users + facts.items) * (factors + 8) + factors + 185,
            (num_negatives + 1) * facts.positives,
            5,
        )
        for factors in (8, 64)
        for num_negatives in (4, 8)
    ]
    assert [row for row in rows if row[-1]] == [max(rows, key=lambda row: row[5:7])]


@with_query_result(training.fixed_epoch_benchmark)
def test_fixed_epoch_benchmark_makes_one_update_per_batch(result, facts):
    report = result.to_pandas()
    steps_per_epoch = math.ceil(5 * facts.positives / 99_000)
    assert report.global_step.tolist() == [
        steps_per_epoch * (epoch + 1) for epoch in range(7)
    ]
    assert (
        report.train_loss.iloc[-1] < report.train_loss.iloc[0]
        and (report.exp_per_second > 0).all()
    )
    assert (report.in_band == report.hr.between(0.61, 0.64)).all()


@with_query_result(training.accuracy_benchmark)
def test_accuracy_benchmark_meets_loss_and_hit_rate_thresholds(result, facts):
    throughput, hit_rate, loss = sorted_rows(result)
    assert (throughput[0], hit_rate[0], loss[0]) == (
        "exp_per_second",
        "hr_at_10",
        "train_loss",
    )
    assert (throughput[2:], hit_rate[2:], loss[2:]) == (
        (None, None),
        (0.63, 0.64),
        (None, None),
    )
    assert throughput[1] > 0 and 0 < loss[1] < 0.5
    assert hit_rate[1] >= 0.75 * facts.popularity_measures()[0]


@with_query_result(training.train_and_rank_holdouts)
def test_trained_model_recommends_holdout_items(result, facts):
    recs = result.sort_by("position").to_pandas()
    recs_by_user = dict(list(recs.groupby("user_id")))
    assert recs_by_user.keys() == set(facts.user_ids)
    for user_ix, user_id in enumerate(facts.user_ids):
        rows = recs_by_user[user_id]
        assert (
            rows.position.tolist() == list(range(1, 11))
            and rows.score.is_monotonic_decreasing
        )
        assert (
            len(set(rows.item_id) & set(facts.item_ids[~facts.is_positive[user_ix]]))
            == 10
        )
        assert (
            rows.is_holdout == (rows.item_id == facts.item_ids[facts.holdouts[user_ix]])
        ).all()
    assert recs.is_holdout.sum() >= 0.5 * (facts.as_popular_as_holdout() <= 10).sum()


@with_query_result(serving.events_to_recommendations)
def test_generates_recommendations_from_raw_events(result, data_dir, facts):
    is_candidate = ~facts.is_positive
    is_candidate[np.arange(facts.users), facts.holdouts] = False
    candidates_by_user = {
        user_id: set(facts.item_ids[row])
        for user_id, row in zip(facts.user_ids, is_candidate, strict=True)
    }
    candidates_by_item = {
        item_id: set(facts.user_ids[row])
        for item_id, row in zip(facts.item_ids, is_candidate.T, strict=True)
    }
    recs = result.sort_by("position").to_pandas()
    assert len(recs) and recs.score.between(0, 1).all()
    item_popularity = dict(
        zip(facts.item_ids, facts.is_positive.sum(axis=0), strict=True)
    )
    recommended_items = []
    for request in run_sql("FROM rec_requests", data_dir).to_pylist():
        user_id, item_id = request["user_id"], request["item_id"]
        candidates = (
            candidates_by_item.get(item_id, set())
            if user_id is None
            else candidates_by_user.get(user_id, set())
        )
        rows = recs[recs.request_id == request["request_id"]]
        assert rows.position.tolist() == list(
            range(1, 1 + min(request["num"] or 0, len(candidates)))
        )
        assert (
            len(set(rows.target) & candidates) == len(rows)
            and rows.score.is_monotonic_decreasing
        )
        if user_id is not None:
            recommended_items.extend(rows.target)
    assert (
        np.mean([item_popularity[item_id] for item_id in recommended_items])
        > facts.positives / facts.items
    )


@with_query_result(training.fit_and_save_user_model)
def test_custom_pipeline_predicts_after_save_and_load(result, data_dir):
    summary_sql = """
        SELECT count(*), count(purchase_probability), avg(purchase_probability) FILTER (event = 'purchased-event'),
               avg(purchase_probability) FILTER (event <> 'purchased-event')
        FROM (SELECT DISTINCT event_id, event FROM app_events
              WHERE app_name = 'tickets' AND target_entity_type = 'item')
        LEFT JOIN predicted USING (event_id)"""
    num_events, num_predictions, purchase_mean, non_purchase_mean = fetch_sql_row(
        summary_sql, data_dir, predicted=result
    )
    assert num_events == num_predictions == result.num_rows
    assert purchase_mean > non_purchase_mean
