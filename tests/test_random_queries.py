"""Tests for randomized and approximate queries: exact checks for invariants, statistical checks for the rest."""

import math
from collections import Counter

import numpy as np
import pytest

from tacitrec.queries import evaluation, events, sampling, serving
from tacitrec.queries.evaluation_sql import FULL_CATALOG_EVALUATION
from tacitrec.queries.events_sql import ENTITY_COUNTS
from tacitrec.queries.serving_sql import RECOMMEND_ITEMS_FOR_ALL_USERS
from tacitrec.queries.shop_sql import ALL_LOGITS, PURCHASES, SCORE, purchases
from tests.comparison import assert_same_rows, with_query_result, run_sql, fetch_sql_row
from tests.ticket_facts import TicketGroundTruth, expected_sampled_metrics


@pytest.fixture(scope="module")
def facts(data_dir):
    return TicketGroundTruth.of(data_dir)


@with_query_result(events.app_event_preview)
def test_preview_returns_counts_and_two_sample_events_per_app(result, data_dir):
    stored_apps = run_sql(
        "SELECT app_name, list(event_id) AS ids FROM app_events GROUP BY ALL", data_dir
    ).to_pylist()
    preview = {row["app_name"]: row for row in result.to_pylist()}
    assert preview.keys() == {app["app_name"] for app in stored_apps}
    for app in stored_apps:
        row, ids = preview[app["app_name"]], app["ids"]
        assert (row["stored_rows"], row["events"]) == (len(ids), len(set(ids)))
        assert len({row["sample_a"], row["sample_b"]} & set(ids)) == 2


@with_query_result(events.approx_entity_counts)
def test_approx_counts_are_within_five_percent(result, data_dir):
    exact = run_sql(ENTITY_COUNTS, data_dir).to_pylist()
    estimates = {row["app_name"]: row for row in result.to_pylist()}
    assert len(estimates) == len(exact)
    purchase_counts = Counter(
        run_sql(f"SELECT app_name FROM {purchases('true')}", data_dir)[
            "app_name"
        ].to_pylist()
    )
    for app in exact:
        assert (
            estimates[app["app_name"]]["purchase_rows"]
            == purchase_counts[app["app_name"]]
        )
        for column in ("users", "items", "pairs"):
            assert estimates[app["app_name"]][column] == pytest.approx(
                app[column], rel=0.05, abs=2
            )


@with_query_result(sampling.sample_training_epoch)
def test_epoch_has_four_uniform_negatives_per_positive(result, facts):
    epoch = result.to_pandas()
    for slot in range(5):
        rows = epoch[epoch.slot == slot]
        facts.assert_are_the_positives(rows.user_ix, rows.positive_ix)
    assert (epoch.label == (epoch.slot == 0)).all()
    assert (epoch.item_ix == epoch.positive_ix).equals(epoch.label)
    facts.assert_are_uniform_negatives(
        epoch.user_ix[~epoch.label], epoch.item_ix[~epoch.label]
    )


@with_query_result(sampling.fresh_epoch_samples)
def test_five_epochs_are_sampled_independently(result, facts):
    user_stats = result.sort_by("user_ix").to_pandas()
    num_positives = facts.is_positive.sum(axis=1)
    num_negatives = (~facts.is_positive).sum(axis=1)
    counts = user_stats[
        ["positive_rows", "distinct_positives", "negative_rows", "collisions"]
    ]
    np.testing.assert_array_equal(counts, num_positives[:, None] * [5, 1, 20, 0])
    expected = (
        num_negatives * (1 - (1 - 1 / num_negatives) ** (20 * num_positives))
    ).sum()
    assert user_stats.distinct_negatives.sum() == pytest.approx(
        expected, abs=5 * math.sqrt(expected)
    )


@with_query_result(sampling.build_eval_lists)
def test_eval_lists_end_with_holdout_and_mask_duplicates(result, facts):
    eval_lists = result.sort_by("user_ix").to_pandas()
    item_ixs = np.stack(eval_lists.item_ixs)
    assert item_ixs.shape == (facts.users, 1000)
    assert (
        item_ixs[:, -1].tolist()
        == eval_lists.positive_ix.tolist()
        == facts.holdouts.tolist()
    )
    facts.assert_are_uniform_negatives(
        np.repeat(eval_lists.user_ix, 999), item_ixs[:, :-1].ravel()
    )
    for items, mask in zip(item_ixs.tolist(), eval_lists.is_duplicate, strict=True):
        canonical_positions = {
            item: position for position, item in reversed(list(enumerate(items)))
        } | {items[-1]: 999}
        assert np.flatnonzero(~mask).tolist() == sorted(canonical_positions.values())


@with_query_result(sampling.shuffle_epoch_order)
def test_epochs_are_shuffled_independently(result, facts):
    order = result.sort_by("element").to_pandas()
    epoch_size = 5 * facts.positives
    first_epoch, second_epoch = (order[order.epoch == epoch] for epoch in (0, 1))
    for epoch in (first_epoch, second_epoch):
        assert (
            epoch.element.tolist() == sorted(epoch.position) == list(range(epoch_size))
        )
        np.testing.assert_array_equal(
            epoch.user_ix, np.tile(np.nonzero(facts.is_positive)[0], 5)
        )
    assert (order.label == (order.element < facts.positives)).all()
    assert (order.batch_id == order.position // 1024).all()
    correlations = np.corrcoef(
        [first_epoch.element, first_epoch.position, second_epoch.position]
    ) - np.eye(3)
    assert np.abs(correlations).max() < 5 / math.sqrt(epoch_size)


@with_query_result(sampling.pad_training_batches)
def test_training_batches_are_padded_to_full_steps(result, facts):
    examples = result.to_pandas().sort_values(["batch_id", "pos"])
    epoch_size = 5 * facts.positives
    assert (1024 * examples.batch_id + examples.pos).tolist() == list(
        range(math.ceil(epoch_size / 8192) * 8192)
    )
    valid = examples[:epoch_size]
    padding = examples[epoch_size:]
    assert (
        valid.is_valid.all() and not padding.is_valid.any() and not padding.label.any()
    )
    positives = valid[valid.label]
    negatives = valid[~valid.label]
    facts.assert_are_the_positives(positives.user_ix, positives.item_ix)
    facts.assert_are_uniform_negatives(negatives.user_ix, negatives.item_ix)
    assert Counter(negatives.user_ix) == Counter(4 * positives.user_ix.tolist())
    padding_ix = padding.groupby("batch_id").cumcount()
    assert (padding.user_ix == padding_ix % facts.users).all() and (
        padding.item_ix == padding_ix % facts.items
    ).all()


@with_query_result(sampling.pad_eval_batches)
def test_eval_batches_are_padded_with_zero_weight_lists(result, facts):
    eval_lists = result.to_pandas().sort_values(["batch_id", "seat"])
    assert (99 * eval_lists.batch_id + eval_lists.seat).tolist() == list(
        range(math.ceil(facts.users / 99) * 99)
    )
    valid = eval_lists[: facts.users]
    padding = eval_lists[facts.users :]
    assert list(zip(valid.user_ix, valid.positive_ix, strict=True)) == list(
        enumerate(facts.holdouts)
    )
    assert padding.is_padding.all() and not valid.is_padding.any()
    assert (padding[["user_ix", "positive_ix", "duplicates"]] == [0, 0, 999]).all(
        axis=None
    )
    assert (eval_lists.weight == (eval_lists.duplicates < 999)).all()


@with_query_result(sampling.write_training_dataset)
def test_written_dataset_contains_each_example_once(result, facts):
    shards = result.to_pandas()
    expected = {
        f"training_cycle_{cycle}": (5 * facts.positives, facts.positives)
        for cycle in range(14)
    }
    expected["eval_data"] = (1000 * facts.users, facts.users)
    assert set(shards.folder) == expected.keys()
    for dir_name, rows in shards.groupby("folder"):
        assert (rows.real_slots.sum(), rows.positives.sum()) == expected[dir_name]
        batches_per_shard = Counter(
            batch % 16 for batch in range(math.ceil(expected[dir_name][0] / 99_000))
        )
        assert dict(zip(rows.shard, rows.batches, strict=True)) == batches_per_shard
    assert (shards.real_slots + shards.padding_slots == 99_000 * shards.batches).all()


@with_query_result(sampling.synthetic_batches)
def test_synthetic_batches_repeat_one_uniform_batch(result, data_dir):
    batches = result.to_pandas()
    assert sorted(batches.batch_id) == list(range(2000))
    num_users, num_items = fetch_sql_row(
        "SELECT (SELECT count(*) FROM model_users), (SELECT count(*) FROM model_items)",
        data_dir,
    )
    for column, upper_bound in {
        "user_ixs": num_users,
        "item_ixs": num_items,
        "is_positive": 2,
        "is_valid": 2,
    }.items():
        values = np.stack(batches[column]).astype(int)
        assert values.shape == (2000, 1024) and (values == values[0]).all()
        assert 0 <= values.min() and values.max() < upper_bound
        assert ((values[0] + 0.5) / upper_bound).mean() == pytest.approx(0.5, abs=0.04)


@with_query_result(evaluation.sampled_holdout_evaluation)
def test_sampled_evaluation_is_consistent_with_full_ranking(result, data_dir):
    full_ranking = (
        run_sql(FULL_CATALOG_EVALUATION, data_dir).to_pandas().query("rivals > 0")
    )
    num_users, *metrics = result.to_pandas().iloc[0]
    assert num_users == len(full_ranking)
    expected = expected_sampled_metrics(
        ((full_ranking.position + 1) / (full_ranking.rivals + 1)).to_numpy()
    )
    assert metrics == pytest.approx(expected, abs=1 / math.sqrt(num_users))


@with_query_result(evaluation.popularity_baseline)
def test_popularity_baseline_ranks_by_training_positives(result, facts):
    num_users, *metrics = result.to_pandas().iloc[0]
    assert num_users == facts.users
    assert metrics == pytest.approx(
        facts.popularity_measures(), abs=1 / math.sqrt(num_users)
    )


@with_query_result(serving.approx_recommend_all_users)
def test_approx_recommendations_have_exact_scores_and_high_recall(result, data_dir):
    approx = result
    exact = run_sql(RECOMMEND_ITEMS_FOR_ALL_USERS, data_dir)
    assert_same_rows(
        approx.select(["user_id", "position"]), exact.select(["user_id", "position"])
    )
    rescore_sql = f"""
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY logit DESC, item_ix DESC)::INT AS position,
               item_id, {SCORE} AS score
        FROM {ALL_LOGITS} SEMI JOIN found USING (user_id, item_id) ANTI JOIN {PURCHASES} USING (user_id, item_id)"""
    assert_same_rows(approx, run_sql(rescore_sql, data_dir, found=approx))
    recall_sql = """SELECT avg((score >= last_score - 1e-12)::INT)
                FROM found JOIN (SELECT user_id, min(score) AS last_score FROM exact GROUP BY ALL) USING (user_id)"""
    assert fetch_sql_row(recall_sql, data_dir, found=approx, exact=exact)[0] >= 0.9
