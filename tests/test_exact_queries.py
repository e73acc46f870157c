"""Tests that every deterministic query returns the same rows as its reference SQL."""

import pytest

from tacitrec.queries import (
    evaluation,
    evaluation_sql,
    events,
    events_sql,
    records,
    records_sql,
    runs,
    runs_sql,
    sampling,
    sampling_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_same_rows, run_sql

SQL_BY_QUERY = {
    events.find_events: events_sql.FIND_EVENTS,
    events.lookup_landed_events: events_sql.LOOKUP_LANDED_EVENTS,
    events.fold_item_properties: events_sql.FOLD_ITEM_PROPERTIES,
    events.fold_user_properties_in_period: events_sql.FOLD_USER_PROPERTIES_IN_PERIOD,
    events.rejected_purchases: events_sql.REJECTED_PURCHASES,
    events.merge_new_purchases: events_sql.MERGE_NEW_PURCHASES,
    events.entity_counts: events_sql.ENTITY_COUNTS,
    events.prepare_ratings: events_sql.PREPARE_RATINGS,
    events.prepare_rating_files: events_sql.PREPARE_RATING_FILES,
    events.order_history_holdout: events_sql.ORDER_HISTORY_HOLDOUT,
    sampling.user_segment_bounds: sampling_sql.USER_SEGMENT_BOUNDS,
    sampling.negative_tally: sampling_sql.NEGATIVE_TALLY,
    sampling.negative_rank_lookup: sampling_sql.NEGATIVE_RANK_LOOKUP,
    sampling.negative_table: sampling_sql.NEGATIVE_TABLE,
    sampling.dataset_summary: sampling_sql.DATASET_SUMMARY,
    sampling.balanced_shards: sampling_sql.BALANCED_SHARDS,
    records.mask_duplicate_items: records_sql.MASK_DUPLICATE_ITEMS,
    records.sampling_quality_report: records_sql.SAMPLING_QUALITY_REPORT,
    records.negative_repeat_histogram: records_sql.NEGATIVE_REPEAT_HISTOGRAM,
    records.rebatch_records: records_sql.REBATCH_RECORDS,
    records.unify_record_schema: records_sql.UNIFY_RECORD_SCHEMA,
    records.validate_records: records_sql.VALIDATE_RECORDS,
    records.decode_record_ids: records_sql.DECODE_RECORD_IDS,
    records.masked_embedding_lookup: records_sql.MASKED_EMBEDDING_LOOKUP,
    records.write_numeric_buffer: records_sql.WRITE_NUMERIC_BUFFER,
    evaluation.embedding_lookup: evaluation_sql.EMBEDDING_LOOKUP,
    evaluation.score_pairs: evaluation_sql.SCORE_PAIRS,
    evaluation.record_training_loss: evaluation_sql.RECORD_TRAINING_LOSS,
    evaluation.positive_ranks: evaluation_sql.POSITIVE_RANKS,
    evaluation.hit_rate_by_cutoff: evaluation_sql.HIT_RATE_BY_CUTOFF,
    evaluation.evaluate_stored_model: evaluation_sql.EVALUATE_STORED_MODEL,
    evaluation.full_catalog_evaluation: evaluation_sql.FULL_CATALOG_EVALUATION,
    evaluation.model_coverage_by_day: evaluation_sql.MODEL_COVERAGE_BY_DAY,
    serving.seen_targets_for_requests: serving_sql.SEEN_TARGETS_FOR_REQUESTS,
    serving.route_requests: serving_sql.ROUTE_REQUESTS,
    serving.answer_requests: serving_sql.ANSWER_REQUESTS,
    serving.replay_requests_as_of: serving_sql.REPLAY_REQUESTS_AS_OF,
    serving.recommend_items_for_all_users: serving_sql.RECOMMEND_ITEMS_FOR_ALL_USERS,
    serving.recommend_users_for_all_items: serving_sql.RECOMMEND_USERS_FOR_ALL_ITEMS,
    serving.recommend_listed_items: serving_sql.RECOMMEND_LISTED_ITEMS,
    streams.ingest_event_stream: streams_sql.INGEST_EVENT_STREAM,
    streams.stream_user_holdouts: streams_sql.STREAM_USER_HOLDOUTS,
    streams.stream_entity_properties: streams_sql.STREAM_ENTITY_PROPERTIES,
    streams.stream_recommendation_refresh: streams_sql.STREAM_RECOMMENDATION_REFRESH,
    streams.serve_request_stream: streams_sql.SERVE_REQUEST_STREAM,
    streams.serve_with_live_purchases: streams_sql.SERVE_WITH_LIVE_PURCHASES,
    streams.stream_throughput_windows: streams_sql.STREAM_THROUGHPUT_WINDOWS,
    streams.stream_threshold_alerts: streams_sql.STREAM_THRESHOLD_ALERTS,
    streams.stream_run_status: streams_sql.STREAM_RUN_STATUS,
    runs.write_metric_log: runs_sql.WRITE_METRIC_LOG,
    runs.write_run_info: runs_sql.WRITE_RUN_INFO,
    runs.parse_run_log: runs_sql.PARSE_RUN_LOG,
    runs.rewrite_run_log: runs_sql.REWRITE_RUN_LOG,
    runs.logged_time_to_target: runs_sql.LOGGED_TIME_TO_TARGET,
    runs.step_throughput: runs_sql.STEP_THROUGHPUT,
    runs.timed_throughput: runs_sql.TIMED_THROUGHPUT,
    runs.minute_throughput: runs_sql.MINUTE_THROUGHPUT,
    runs.epoch_report: runs_sql.EPOCH_REPORT,
    runs.run_final_stats: runs_sql.RUN_FINAL_STATS,
    runs.first_epoch_over_threshold: runs_sql.FIRST_EPOCH_OVER_THRESHOLD,
    runs.benchmark_band_report: runs_sql.BENCHMARK_BAND_REPORT,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(query, result, data_dir):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
