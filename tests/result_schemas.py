"""Output schema contracts (column names and types) for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

RESULT_SCHEMAS = {
    "daily_load_spins": """
        datafile_date string, id bigint, event_time timestamp_ntz, play_bet bigint, play_win decimal(20,5),
        altid_supid string, altid_socid string, device_id string, device_id_type_os string,
        device_id_type_model string, device_platform string""",
    "daily_load_logins": """
        datafile_date string, id bigint, login_date timestamp_ntz, install_date timestamp_ntz, revenue decimal(20,6)""",
    "load_configured_tables": """
        table_name string, datafile_date string, file_name string, status string, bad_lines bigint,
        rows_before bigint, rows_after bigint""",
    "load_to_database": """
        table_name string, datafile_date string, row_count bigint, players bigint, amount decimal(38,6)""",
    "reload_stale_days": """
        table_name string, datafile_date string, action string, rows_after bigint, amount_after decimal(38,6)""",
    "flatten_spin_lines": """
        line_no bigint, datafile_date string, id bigint, event_time timestamp_ntz, play_bet bigint,
        play_win decimal(20,5), altid_supid string, altid_socid string, device_id string, device_id_type_os string,
        device_id_type_model string, device_platform string, error string""",
    "flatten_login_lines": """
        line_no bigint, datafile_date string, id bigint, login_date timestamp_ntz, install_date timestamp_ntz,
        revenue decimal(20,6), error string""",
    "files_to_awards": """
        PlayerId bigint, ChipsAwarded decimal(38,5), DollarsAwarded decimal(38,2), chips_change decimal(38,5)""",
    "awards_from_stored_table": """
        PlayerId bigint, ChipsAwarded decimal(38,5), DollarsAwarded decimal(38,2), max_total_win decimal(38,5)""",
    "export_stored_tables": """
        table_name string, datafile_date string, id bigint, event_time timestamp_ntz, play_bet bigint,
        play_win decimal(20,5), altid_supid string, altid_socid string, device_id string, device_id_type_os string,
        device_id_type_model string, device_platform string, login_date timestamp_ntz, install_date timestamp_ntz,
        revenue decimal(20,6)""",
    "cohort_refresh_after_load": """
        install_date date, retention_D3 decimal(5,2), ARPI_D7 double, previous_retention_D3 decimal(5,2),
        previous_ARPI_D7 double""",
    "merge_login_days": """
        id bigint, login_day date, install_date timestamp_ntz, revenue decimal(20,6), datafile_date string,
        source string""",
    "stale_days": """
        table_name string, datafile_date string, modified_time timestamp_ntz, loaded_time timestamp_ntz,
        table_rows bigint, status string""",
    "reconcile_load": """
        table_name string, datafile_date string, file_rows bigint, bad_lines bigint, table_rows bigint,
        missing_rows bigint, extra_rows bigint""",
    "json_path_profile": """
        source string, path string, json_type string, line_count bigint, first_file string, last_file string""",
    "late_arrival_profile": "table_name string, lag_days int, row_count bigint, complete_share double",
    "login_quality": """
        datafile_date string, row_count bigint, incomplete bigint, bad_revenue bigint, before_install bigint,
        later_install bigint, repeats bigint""",
    "cohort_retention_arpi": "install_date date, retention_D3 decimal(5,2), ARPI_D7 double",
    "install_facts": "id bigint, install_day date, login_rows bigint, day3_logins bigint, spent_by_d7 decimal(38,6)",
    "cohort_player_metrics": """
        install_day date, installs bigint, retained bigint, retention_d3 decimal(5,2), revenue_d7 decimal(38,6),
        arpi_d7 double""",
    "cohort_curves": """
        install_day date, age int, installs bigint, active bigint, retention double, revenue_to_date decimal(38,6),
        arpi double""",
    "daily_activity": """
        login_day date, active_players bigint, new_players bigint, payers bigint, revenue decimal(38,6),
        revenue_per_active double, active_7d bigint""",
    "login_streaks": "id bigint, first_day date, last_day date, days int, revenue decimal(38,6), days_away int",
    "approx_active_players": "activity_day date, active_1d bigint, active_7d bigint, active_30d bigint",
    "predict_day3_return": "id bigint, install_day date, split string, returned boolean, probability double",
    "predict_day30_revenue": """
        id bigint, install_day date, split string, revenue_d7 decimal(38,6), revenue_d30 decimal(38,6),
        predicted_d30 double""",
    "read_spins_csv": """
        line_no bigint, id bigint, event_time string, play_bet bigint, play_win decimal(20,5), error string""",
    "awards_runs": "PlayerId bigint, ChipsAwarded double, DollarsAwarded double",
    "awards_input_order": "PlayerId bigint, ChipsAwarded double, DollarsAwarded double",
    "awards_skip_null_bets": "PlayerId bigint, ChipsAwarded decimal(38,5), DollarsAwarded decimal(38,2)",
    "awards_closed_sessions": "id bigint, max_total_win decimal(38,5)",
    "awards_rule_diff": """
        id bigint, best_run decimal(38,5), best_skip_nulls decimal(38,5), best_closed decimal(38,5),
        chips_at_stake decimal(38,5)""",
    "awards_upsert_keep_max": "id bigint, play_win decimal(38,5), previous_win decimal(38,5), action string",
    "award_cost_by_cohort": """
        install_day date, players bigint, awarded_players bigint, dollars_awarded decimal(38,2),
        revenue decimal(38,6), cost_share double""",
    "players_without_free_spins": "id bigint, spins bigint, last_spin_time timestamp_ntz, login_rows bigint",
    "spin_run_labels": """
        id bigint, position bigint, event_time timestamp_ntz, play_bet bigint, play_win decimal(20,5),
        starts_run boolean, run_no bigint""",
    "running_free_win": """
        id bigint, position bigint, event_time timestamp_ntz, play_bet bigint, play_win decimal(20,5),
        running_win decimal(38,5)""",
    "free_spin_sessions": """
        id bigint, session_no bigint, start_time timestamp_ntz, end_time timestamp_ntz, spins bigint,
        total_win decimal(38,5), trigger_bet bigint, is_open boolean""",
    "play_sittings": """
        id bigint, sitting_no bigint, start_time timestamp_ntz, end_time timestamp_ntz, duration_us bigint,
        spins bigint, free_spins bigint, total_bet decimal(38,5), total_win decimal(38,5)""",
    "player_day_facts": """
        id bigint, activity_day date, logins bigint, revenue decimal(38,6), spins bigint, free_spins bigint,
        total_bet decimal(38,5), total_win decimal(38,5), revenue_to_date decimal(38,6)""",
    "next_paid_spin": """
        id bigint, event_time timestamp_ntz, play_win decimal(20,5), next_paid_time timestamp_ntz, spins bigint,
        total_win decimal(38,5)""",
    "top_free_sessions": """
        play_day date, place int, id bigint, start_time timestamp_ntz, spins bigint, total_win decimal(38,5),
        chips_awarded decimal(38,5)""",
    "payout_by_device": """
        play_day date, device_platform string, device_id_type_os string, spins bigint, free_spins bigint,
        players bigint, total_bet decimal(38,5), total_win decimal(38,5), free_win decimal(38,5),
        payout_ratio double""",
    "approx_win_quantiles": """
        play_bet bigint, n bigint, p50 decimal(20,5), p90 decimal(20,5), p99 decimal(20,5), max_win decimal(20,5)""",
    "heavy_spinners": "kind string, identifier string, estimated_spins bigint, total_spins bigint",
    "player_identity_clusters": "id bigint, cluster_id bigint, cluster_size bigint",
    "read_experiment_csv": "column_name string, position int, kind string, row_count bigint, empty_count bigint",
    "ab_preview": """
        position int, player_id bigint, ab_group string, preferred_game string, spins bigint, mean_wager double,
        spend double""",
    "ab_summary": """
        level string, ab_group string, preferred_game string, row_count bigint, players bigint, spins_sum bigint,
        wager_sum double, spend_sum double, spins_mean double, wager_mean double, spend_mean double""",
    "ab_summary_csv": """
        level string, ab_group string, preferred_game string, row_count bigint, players bigint, spins_sum bigint,
        wager_sum double, spend_sum double, spins_mean double, wager_mean double, spend_mean double""",
    "ab_describe": """
        metric string, n bigint, mean double, std double, min_value double, q25 double, q50 double, q75 double,
        max_value double""",
    "ab_assignment_check": """
        scope string, ab_group string, row_count bigint, null_ids bigint, players bigint, repeated_players bigint,
        crossover_players bigint, is_clean boolean""",
    "ab_metric_quality": """
        ab_group string, metric string, row_count bigint, missing bigint, invalid bigint, zeros bigint,
        positive bigint""",
    "ab_abnormal_values": "player_id bigint, ab_group string, metric string, metric_value double, z_score double",
    "ab_lift": """
        scope string, preferred_game string, metric string, n_a bigint, n_b bigint, mean_a double, mean_b double,
        difference double, std_error double, significant boolean""",
    "ab_mix_adjusted_lift": """
        metric string, n bigint, raw_difference double, adjusted_difference double, std_error double""",
    "ab_bootstrap_interval": "metric string, difference double, low double, high double",
    "ab_game_mix": """
        ab_group string, preferred_game string, observed bigint, share double, expected double, residual double,
        chi_square double""",
    "ab_player_outcomes": """
        ab_group string, players bigint, installed bigint, retained bigint, retention_d3 double, arpi_d7 double,
        chips_awarded decimal(38,5)""",
    "player_segments": "player_id bigint, spins double, mean_wager double, spend double, segment int",
    "read_feed_csv": """
        line_no bigint, book_id bigint, seq_num bigint, add_order_id string, add_side string, add_price double,
        add_qty bigint, update_order_id string, update_side string, update_price double, update_qty bigint,
        delete_order_id string, delete_side string, trade_order_id string, trade_side string, trade_price double,
        trade_qty bigint, feed_time string, error string""",
    "normalize_l3": """
        arrival_no bigint, book_id bigint, seq_num bigint, op string, order_id string, side string, price double,
        qty bigint, event_time timestamp_ntz, valid boolean""",
    "bbo_batch": """
        book_id bigint, time string, bid_price double, ask_price double, bid_size bigint, ask_size bigint,
        seq_num bigint""",
    "bbo_csv_files": """
        book_id bigint, time string, bid_price double, ask_price double, bid_size bigint, ask_size bigint,
        seq_num bigint, position bigint""",
    "sort_feed_files": "book_id bigint, position bigint, seq_num bigint, raw_line string",
    "feed_rejects": "arrival_no bigint, book_id bigint, seq_num bigint, reason string",
    "sequence_audit": "book_id bigint, kind string, first_seq bigint, last_seq bigint, n bigint, conflicting boolean",
    "feed_disorder": "book_id bigint, events bigint, late_events bigint, max_lateness bigint, peak_waiting bigint",
    "quote_diff": "book_id bigint, seq_num bigint, kind string, differing string",
    "book_integrity": """
        book_id bigint, applied bigint, off_price_trades bigint, overfills bigint, negative_levels bigint,
        mismatched_levels bigint""",
    "order_state_history": """
        book_id bigint, seq_num bigint, op string, side string, order_id string, prev_price double, prev_qty bigint,
        new_price double, new_qty bigint""",
    "order_lifecycles": """
        book_id bigint, first_seq bigint, side string, order_id string, last_seq bigint, first_price double,
        first_qty bigint, amendments bigint, trades bigint, traded_qty bigint, outcome string, duration_us bigint""",
    "level_history": """
        book_id bigint, side string, price double, seq_num bigint, delta bigint, size bigint, next_seq bigint""",
    "book_depth": """
        book_id bigint, symbol string, side string, level_no int, price double, size bigint, cumulative_size bigint""",
    "depth_snapshots": "book_id bigint, seq_num bigint, side string, level_no int, price double, size bigint",
    "quote_bars": """
        book_id bigint, bar_start timestamp_ntz, quotes bigint, open_mid double, high_mid double, low_mid double,
        close_mid double, mean_spread double""",
    "trades_with_quotes": """
        book_id bigint, seq_num bigint, side string, price double, qty bigint, quote_seq bigint, bid_price double,
        ask_price double, quote_age_us bigint, at_best boolean""",
    "crossed_book_episodes": """
        book_id bigint, first_seq bigint, last_seq bigint, quotes bigint, max_overlap double,
        start_time timestamp_ntz, end_time timestamp_ntz""",
    "predict_mid_move": "book_id bigint, seq_num bigint, split string, moved_up boolean, probability double",
    "bbo_stream": """
        book_id bigint, time string, bid_price double, ask_price double, bid_size bigint, ask_size bigint,
        seq_num bigint""",
    "bbo_stream_csv_files": """
        book_id bigint, time string, bid_price double, ask_price double, bid_size bigint, ask_size bigint,
        seq_num bigint, position bigint""",
    "bbo_stream_restart": """
        book_id bigint, time string, bid_price double, ask_price double, bid_size bigint, ask_size bigint,
        seq_num bigint, run_no int""",
    "stream_resequence": "book_id bigint, seq_num bigint, arrival_no bigint, released_by bigint",
    "stream_feed_status": """
        book_id bigint, next_seq bigint, released bigint, waiting bigint, rejected bigint, status string""",
    "stream_book_state": "book_id bigint, side string, order_id string, price double, qty bigint, last_seq bigint",
    "stream_trade_bars": """
        book_id bigint, bar_start timestamp_ntz, trades bigint, volume bigint, open_price double, high_price double,
        low_price double, close_price double, vwap double""",
    "stream_awards": "PlayerId bigint, ChipsAwarded decimal(38,5), DollarsAwarded decimal(38,2)",
    "stream_cohort_metrics": """
        install_day date, installs bigint, retained bigint, retention_d3 decimal(5,2), revenue_d7 decimal(38,6),
        arpi_d7 double""",
    "stream_spin_ingest": """
        datafile_date string, loaded_rows bigint, quarantined bigint, players bigint, total_win decimal(38,5),
        last_event_time timestamp_ntz""",
}


def assert_declared_schema(query: Callable, result_df: DataFrame) -> None:
    assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
        RESULT_SCHEMAS[query.__name__].split()
    )
