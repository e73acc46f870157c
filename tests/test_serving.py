"""Tests for recommendation serving, using data with tied scores, a hot user and a hot item."""

import json

import numpy as np
import pytest
from tacitrec.operators.ranking import recommend
from tacitrec.operators.requests import (
    RoutedRequests,
    answer_requests,
    answer_requests_as_of,
    count_candidates,
    route,
)
from tacitrec.plans.serving import serve_requests
from tacitrec.sources import schemas
from tests.builders import (
    ITEM_BASE,
    USER_BASE,
    at_minute,
    make_model,
    make_random_weights,
    collect_sorted_rows,
    table,
)

USERS = range(USER_BASE, USER_BASE + 10)
ITEMS = range(ITEM_BASE, ITEM_BASE + 14)
WEIGHTS = make_random_weights(len(USERS), len(ITEMS))
WEIGHTS["user"][[4, 8]] = WEIGHTS["user"][3]
WEIGHTS["item"][7:] = WEIGHTS["item"][:7]

# Maps each (user, item) pair to the minute it was first stored. User 100 buys every item and every user buys item 505.
STORED_PURCHASES = {(100, item): item % 7 for item in ITEMS} | {
    (user, 505): user % 9 for user in USERS
}
STORED_PURCHASES |= {(101, item): item % 11 for item in ITEMS[:12]} | {
    (102, 999): 0,
    (999, 501): 0,
}

REQUESTS = [
    (1, 101, None, 3, at_minute(0)),
    (1, 101, None, 3, at_minute(0)),
    (2, 101, 500, 5, at_minute(6)),
    (3, 100, None, 2, at_minute(3)),
    (4, None, 505, 4, at_minute(4)),
    (5, None, 501, 2**31 - 1, at_minute(0)),
    (6, 102, None, 0, at_minute(0)),
    (7, 102, None, -1, at_minute(0)),
    (8, None, None, None, at_minute(0)),
    (9, 999, None, None, at_minute(0)),
    (10, 999, 500, 1, at_minute(0)),
    *[
        (request_id, 103, None, request_id - 10, at_minute(5))
        for request_id in range(11, 24)
    ],
]


@pytest.fixture(scope="module")
def model(spark):
    return make_model(spark, WEIGHTS)


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        (*pair, at_minute(minute + delay))
        for pair, minute in STORED_PURCHASES.items()
        for delay in (0, 100)
    ]
    return table(
        spark, rows, "user_id bigint, item_id bigint, creation_time timestamp_ntz"
    )


def test_batch_without_servable_requests_returns_no_recommendations(
    spark, model, purchases
):
    routed = RoutedRequests.of(
        table(spark, REQUESTS[6:11], schemas.REQUESTS_SCHEMA), model
    )
    assert collect_sorted_rows(answer_requests(routed, purchases, model)) == []
