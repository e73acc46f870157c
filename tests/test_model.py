"""Tests for network computations, scoring and evaluation list ranking."""

import math

import numpy as np
import pytest

from tacitrec.model.network import ModelShape, cross_entropy
from tacitrec.model.placement import ModelPlacement
from tacitrec.model.weights import Model
from tacitrec.operators.evaluation import (
    rank_lists,
    compute_ranking_metrics,
    compute_record_losses,
)
from tacitrec.operators.scoring import masked_lookup, score
from tacitrec.plans.evaluation import evaluate_stored_lists
from tacitrec.sources import schemas
from tests.builders import (
    ITEM_BASE,
    USER_BASE,
    make_model,
    make_model_tables,
    make_random_weights,
    collect_sorted_rows,
    table,
)

WEIGHTS = make_random_weights(users=6, items=9)


def make_model_from_scores(spark, scores):
    """Build a model whose logit for user ``u`` and item ``i`` is ``scores[u][i]``."""
    user_count, item_count = np.shape(scores)
    weights = {
        name: 0 * tensor
        for name, tensor in make_random_weights(
            user_count, item_count, ModelShape(item_count, (2, 1))
        ).items()
    }
    (
        weights["user"][:, :item_count],
        weights["item"][:, :item_count],
        weights["kernel_2"][:item_count],
    ) = (scores, np.eye(item_count), 1)
    return make_model(spark, weights)


def test_cross_entropy_is_finite_for_extreme_logits():
    assert cross_entropy(np.array([1e6, -1e6]), True).tolist() == [0.0, 1e6]


def test_rejects_odd_first_layer_size():
    with pytest.raises(ValueError, match="must be even"):
        ModelShape(layers=(15, 8))


@pytest.mark.parametrize(
    ("part", "damage", "complaint"),
    [
        (
            0,
            ["user_id", "user_ix", "slice(vec, 1, IF(user_ix = 2, 3, 4)) AS vec"],
            "1 user vectors are not 4 finite",
        ),
        (
            1,
            ["item_id", "item_ix", "array(0D, 0D, 0D, double('nan')) AS vec"],
            "9 item vectors",
        ),
        (2, ["layer_no", "kernel", "array(0D) AS bias"], "do not fit together"),
        (2, ["layer_no + 1 AS layer_no", "kernel", "bias"], "numbered from 1"),
    ],
)
def test_load_validates_weight_shapes(spark, part, damage, complaint):
    tables = make_model_tables(spark, WEIGHTS)
    tables[part] = tables[part].selectExpr(*damage)
    with pytest.raises(ValueError, match=complaint):
        Model.load(*tables)


def test_pairs_with_unknown_ids_are_kept_with_null_scores(spark, tight_limits):
    model = make_model_from_scores(spark, [[-2000.0, 0.0, 2000.0]])
    pairs = [
        (None, ITEM_BASE),
        (7, ITEM_BASE),
        *[(USER_BASE, ITEM_BASE + ix) for ix in range(4)],
    ]
    null_scores = (None, None, None)
    expected_scores = [(-2000.0, 0.0, 0), (0.0, 0.5, 0), (2000.0, 1.0, 1)]
    scored_rows = collect_sorted_rows(
        score(table(spark, pairs, "user_id bigint, item_id bigint"), model)
    )
    assert [row[2:] for row in scored_rows] == [
        null_scores,
        null_scores,
        *expected_scores,
        null_scores,
    ]


def test_masked_lookup_accepts_arbitrary_weights(spark):
    mask_df = table(
        spark,
        [(0, 1.0), (1, -2.5), (2, 0.0), (3, None), (99, 1.0)],
        "item_ix bigint, weight double",
    )
    actual = collect_sorted_rows(
        masked_lookup(mask_df, make_model(spark, WEIGHTS).items, 4, "weight")
    )
    np.testing.assert_allclose(
        [vec for *_, vec in actual], WEIGHTS["item"][:5] * [[1], [-2.5], [0], [0], [0]]
    )


def test_hit_rate_and_ndcg_match_manual_calculation(spark, any_limits):
    model = make_model_from_scores(
        spark, [[1, 2, 3, 0], [3, 1, 0, 2], [0, 2, 3, 0], [2, 4, 2, 3], [5, 5, 0, 0]]
    )
    eval_lists = [[1, 1, 2, 0], [1, 2, 3, 0], [1, 2, 1, 0], [2, 1, 0, 3], [0, 1, 2, 0]]
    invalid_rows = [(5, 0, [0, 0, 0, 0]), (6, 9, [1, 2, 3, 0]), (7, 0, [1, 2, 9, 0])]
    eval_lists_df = table(
        spark,
        [(user, user, items) for user, items in enumerate(eval_lists)] + invalid_rows,
        schemas.EVAL_RECORDS_SCHEMA,
    )
    ranks_df = rank_lists(eval_lists_df, ModelPlacement.of(model))
    expected_positions = {False: [3, 0, 3, 1, 2], True: [2, 0, 2, 1, 1]}
    actual = collect_sorted_rows(ranks_df, "list_id", "position", "position_deduped")
    assert actual == list(zip(range(5), *expected_positions.values(), strict=True))
    for k, drop_duplicates, count, hits, hit_rate, ndcg, _ in collect_sorted_rows(
        compute_ranking_metrics(ranks_df, [1, 2, 3, 4])
    ):
        hit_positions = [
            position for position in expected_positions[drop_duplicates] if position < k
        ]
        assert (count, hits, hit_rate) == (
            5,
            len(hit_positions),
            len(hit_positions) / 5,
        )
        assert ndcg == pytest.approx(
            sum(math.log(2) / math.log(position + 2) for position in hit_positions) / 5
        )


def test_loss_ignores_padding_and_unknown_indexes(spark, tight_limits):
    train_records = [
        (
            1,
            0,
            0,
            [0, 0, 0, 9],
            [0, 0, 0, 0],
            [True, False, True, True],
            [True, True, False, True],
        ),
        (2, 0, 0, [0] * 4, [0] * 4, [True] * 4, [False] * 4),
    ]
    losses_df = compute_record_losses(
        make_model_from_scores(spark, [[0.0]]),
        table(spark, train_records, schemas.TRAIN_RECORDS_SCHEMA),
        4,
    )
    np.testing.assert_allclose(
        collect_sorted_rows(losses_df),
        [(1, 0, 2, math.log(2), math.log(2) / 2), (2, 0, 0, 0, 0)],
    )
