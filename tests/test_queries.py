"""Test the predefined queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from spinbook.plans import (
    books,
    books_sql,
    cohorts,
    cohorts_sql,
    experiments,
    experiments_sql,
    loading,
    loading_sql,
    spins,
    spins_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql
from tests.result_schemas import assert_declared_schema
from tests.samples import random_tables, write_tables

SQL_BY_QUERY = {
    loading.daily_load_spins: loading_sql.LOADED_SPINS,
    loading.daily_load_logins: loading_sql.LOADED_LOGINS,
    loading.load_configured_tables: loading_sql.LOAD_OUTCOMES,
    loading.load_to_database: loading_sql.DATABASE_TOTALS,
    loading.reload_stale_days: loading_sql.CATCH_UP_OUTCOMES,
    loading.flatten_spin_lines: loading_sql.SPIN_RECORDS,
    loading.flatten_login_lines: loading_sql.LOGIN_RECORDS,
    loading.files_to_awards: loading_sql.AWARD_CHANGES,
    loading.awards_from_stored_table: loading_sql.AWARDS_AFTER_LOAD,
    loading.export_stored_tables: loading_sql.EXPORTED_ROWS,
    loading.cohort_refresh_after_load: loading_sql.REFRESHED_COHORT_REPORT,
    loading.merge_login_days: loading_sql.MERGED_LOGIN_DAYS,
    loading.stale_days: loading_sql.DAY_FRESHNESS,
    loading.reconcile_load: loading_sql.RECONCILIATION,
    loading.json_path_profile: loading_sql.JSON_PATH_PROFILE,
    loading.late_arrival_profile: loading_sql.ARRIVAL_LAGS,
    loading.login_quality: loading_sql.LOGIN_ANOMALIES,
    cohorts.cohort_retention_arpi: cohorts_sql.ROW_WEIGHTED_REPORT,
    cohorts.install_facts: cohorts_sql.INSTALL_FACTS,
    cohorts.cohort_player_metrics: cohorts_sql.INSTALL_WEIGHTED_REPORT,
    cohorts.cohort_curves: cohorts_sql.COHORT_CURVES,
    cohorts.daily_activity: cohorts_sql.DAILY_ACTIVITY,
    cohorts.login_streaks: cohorts_sql.LOGIN_STREAKS,
    spins.read_spins_csv: spins_sql.SPIN_EXPORT,
    spins.awards_runs: spins_sql.AWARDS_BY_RUNS,
    spins.awards_input_order: spins_sql.AWARDS_IN_FILE_ORDER,
    spins.awards_skip_null_bets: spins_sql.AWARDS_IN_CENTS,
    spins.awards_closed_sessions: spins_sql.BEST_CLOSED_SESSIONS,
    spins.awards_rule_diff: spins_sql.RULE_DISAGREEMENTS,
    spins.awards_upsert_keep_max: spins_sql.MERGED_BEST_WINS,
    spins.award_cost_by_cohort: spins_sql.AWARD_COST_BY_COHORT,
    spins.players_without_free_spins: spins_sql.PLAYERS_WITHOUT_FREE_SPINS,
    spins.spin_run_labels: spins_sql.SPIN_RUN_LABELS,
    spins.running_free_win: spins_sql.RUNNING_FREE_WIN,
    spins.free_spin_sessions: spins_sql.FREE_SPIN_SESSIONS,
    spins.play_sittings: spins_sql.PLAY_SESSIONS,
    spins.player_day_facts: spins_sql.PLAYER_DAYS,
    spins.next_paid_spin: spins_sql.NEXT_PAID_SPIN,
    spins.top_free_sessions: spins_sql.TOP_FREE_SESSIONS,
    spins.payout_by_device: spins_sql.PAYOUT_BY_DEVICE,
    spins.heavy_spinners: spins_sql.HEAVY_SPINNERS,
    spins.player_identity_clusters: spins_sql.IDENTITY_CLUSTERS,
    experiments.read_experiment_csv: experiments_sql.EXPORT_COLUMN_PROFILE,
    experiments.ab_preview: experiments_sql.PREVIEW,
    experiments.ab_summary: experiments_sql.SUMMARY,
    experiments.ab_summary_csv: experiments_sql.SUMMARY,
    experiments.ab_describe: experiments_sql.METRIC_STATS,
    experiments.ab_assignment_check: experiments_sql.ASSIGNMENT_CHECK,
    experiments.ab_metric_quality: experiments_sql.METRIC_QUALITY,
    experiments.ab_abnormal_values: experiments_sql.OUTLIERS,
    experiments.ab_lift: experiments_sql.LIFT,
    experiments.ab_mix_adjusted_lift: experiments_sql.MIX_ADJUSTED_LIFT,
    experiments.ab_game_mix: experiments_sql.GAME_MIX,
    experiments.ab_player_outcomes: experiments_sql.PLAYER_OUTCOMES,
    books.read_feed_csv: books_sql.FEED_LINES,
    books.normalize_l3: books_sql.NORMALIZED_EVENTS,
    books.bbo_batch: books_sql.QUOTES,
    books.bbo_csv_files: books_sql.QUOTES_FROM_FEED_LINES,
    books.sort_feed_files: books_sql.SORTED_FEED_LINES,
    books.feed_rejects: books_sql.REJECTED_EVENTS,
    books.sequence_audit: books_sql.SEQUENCE_ERRORS,
    books.feed_disorder: books_sql.OUT_OF_ORDER_STATS,
    books.quote_diff: books_sql.RETRANSMISSION_EFFECTS,
    books.book_integrity: books_sql.BOOK_INTEGRITY,
    books.order_state_history: books_sql.ORDER_STATE_HISTORY,
    books.order_lifecycles: books_sql.ORDER_LIFECYCLES,
    books.level_history: books_sql.LEVEL_HISTORY,
    books.book_depth: books_sql.BOOK_DEPTH,
    books.depth_snapshots: books_sql.DEPTH_SNAPSHOTS,
    books.quote_bars: books_sql.QUOTE_BARS,
    books.trades_with_quotes: books_sql.TRADES_WITH_QUOTES,
    books.crossed_book_episodes: books_sql.CROSSED_EPISODES,
    streams.bbo_stream: books_sql.QUOTES,
    streams.bbo_stream_csv_files: books_sql.QUOTES_FROM_FEED_LINES,
    streams.bbo_stream_restart: streams_sql.QUOTES_BY_RUN,
    streams.stream_resequence: streams_sql.RELEASED_EVENTS,
    streams.stream_feed_status: streams_sql.FEED_STATUS,
    streams.stream_book_state: streams_sql.RESTING_ORDERS,
    streams.stream_trade_bars: streams_sql.TRADE_BARS,
    streams.stream_awards: spins_sql.AWARDS_IN_CENTS,
    streams.stream_cohort_metrics: cohorts_sql.INSTALL_WEIGHTED_REPORT,
    streams.stream_spin_ingest: streams_sql.INGESTED_SPIN_DAYS,
}

APPROXIMATE_QUERIES = [
    cohorts.approx_active_players,
    cohorts.predict_day3_return,
    cohorts.predict_day30_revenue,
    spins.approx_win_quantiles,
    experiments.ab_bootstrap_interval,
    experiments.player_segments,
    books.predict_mid_move,
]


def names(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **random_tables(seed=1))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=names)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    assert_declared_schema(query, result_df)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES, ids=names)
def test_approximate_queries_match_declared_schema(spark, awkward_dir, query):
    assert_declared_schema(query, query(spark, awkward_dir))


@pytest.mark.slow
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=names)
def test_matches_sql_on_sample_tables(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
