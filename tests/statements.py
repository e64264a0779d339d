"""Map each job whose full result can be expressed in SQL to its reference query."""

from lullwatch.plans import (
    activity,
    activity_sql,
    audits,
    audits_sql,
    files,
    files_sql,
    idleness,
    idleness_sql,
    messages,
    messages_sql,
    monitoring,
    monitoring_sql,
    panes,
    panes_sql,
    traffic,
    traffic_sql,
)

REFERENCE_SQL = {
    monitoring.monitor_stream: monitoring_sql.PUBLISHED_MESSAGES,
    monitoring.monitor_subscriptions: monitoring_sql.BRANCH_COUNTS,
    monitoring.idle_signals: monitoring_sql.IDLE_SIGNALS,
    monitoring.stream_pane_counts: monitoring_sql.FIRED_PANE_COUNTS,
    messages.read_messages: messages_sql.RECORDED_MESSAGES,
    messages.publish_messages: messages_sql.PUBLISHED_TEXTS,
    messages.fan_out: messages_sql.BRANCH_TOTALS,
    messages.decode_payloads: messages_sql.DECODED_PAYLOADS,
    messages.drop_heartbeats: messages_sql.REAL_TEXTS,
    messages.encode_messages: messages_sql.ENCODED_MESSAGES,
    messages.forward_payloads: messages_sql.FORWARDED_PAYLOADS,
    messages.stream_forward_once: messages_sql.FIRST_DELIVERIES,
    messages.import_message_dump: messages_sql.IMPORTED_DUMP_LINES,
    messages.load_payload_table: messages_sql.LOADED_PAYLOAD_TABLE,
    messages.load_json_payloads: messages_sql.LOADED_JSON_PAYLOADS,
    panes.assign_panes: panes_sql.MESSAGE_PANES,
    panes.count_per_pane: panes_sql.PANE_COUNTS,
    panes.filter_idle_panes: panes_sql.IDLE_PANES,
    panes.format_count_messages: panes_sql.COUNT_MESSAGES,
    panes.make_heartbeats: panes_sql.HEARTBEATS,
    panes.event_log_idle_signals: panes_sql.EVENT_LOG_IDLE_SIGNALS,
    panes.subscription_pane_counts: panes_sql.SUBSCRIPTION_PANE_COUNTS,
    panes.heartbeat_feedback: panes_sql.FEEDBACK_PANES,
    panes.count_or_time_panes: panes_sql.COUNT_OR_TIME_PANES,
    idleness.idle_episodes: idleness_sql.IDLE_EPISODES,
    idleness.idle_signal_audit: idleness_sql.IDLE_SIGNAL_AUDIT,
    idleness.pane_delay_sweep: idleness_sql.PANE_DELAY_SWEEP,
    idleness.export_on_idle: idleness_sql.EXPORT_BATCHES,
    idleness.heartbeat_round_trips: idleness_sql.HEARTBEAT_ROUND_TRIPS,
    idleness.stalled_heartbeats: idleness_sql.STALLED_HEARTBEATS,
    idleness.job_run_panes: idleness_sql.JOB_RUN_PANES,
    files.label_windows: files_sql.WINDOW_LABELS,
    files.window_file_manifest: files_sql.WINDOW_FILE_MANIFEST,
    files.file_name_collisions: files_sql.FILE_NAME_COLLISIONS,
    files.window_coverage_gaps: files_sql.WINDOW_COVERAGE_GAPS,
    files.archive_payloads: files_sql.ARCHIVED_PAYLOAD_FILES,
    files.merge_late_lines: files_sql.MERGED_WINDOWS,
    activity.stream_window_counts: activity_sql.CLOSED_WINDOW_COUNTS,
    activity.stream_sliding_rates: activity_sql.SLIDING_RATES,
    activity.stream_sessions: activity_sql.ENDED_SESSIONS,
    activity.stream_silence_alerts: activity_sql.SILENCE_ALERTS,
    activity.stream_subscription_status: activity_sql.SUBSCRIPTION_STATUS,
    audits.quarantine_malformed_payloads: audits_sql.MALFORMED_PAYLOADS,
    audits.heartbeat_filter_audit: audits_sql.HEARTBEAT_FILTER_AUDIT,
    audits.stripped_attributes: audits_sql.STRIPPED_ATTRIBUTES,
    audits.reconcile_forwarding: audits_sql.RECONCILED_FORWARDING,
    audits.redelivery_report: audits_sql.REDELIVERY_REPORT,
    audits.missing_deliveries: audits_sql.MISSING_DELIVERIES,
    audits.backlog_peaks: audits_sql.BACKLOG_PEAKS,
    audits.lateness_profile: audits_sql.LATENESS_PROFILE,
    audits.monitor_coverage_gaps: audits_sql.MONITOR_COVERAGE_GAPS,
    audits.monitor_settings_audit: audits_sql.SETTINGS_FINDINGS,
    traffic.topic_publish_volume: traffic_sql.TOPIC_PUBLISH_VOLUME,
    traffic.frequent_payloads: traffic_sql.FREQUENT_PAYLOADS,
    traffic.topic_reach: traffic_sql.TOPIC_REACH,
    traffic.forwarding_loops: traffic_sql.FORWARDING_LOOPS,
}
