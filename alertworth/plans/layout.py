"""Table definitions and artifact names for a run's output folder."""

from alertworth.sources.chat import RECEIPTS_SCHEMA
from alertworth.sources.run_folder import StageTable

_QUEUE_SCHEMA = """
    source_file string, row_no bigint, payment_id string, alert_codes string, added_at timestamp,
    reviewed string, risk_status_enum string, date_reviewed string"""
_METRICS_SCHEMA = "manual_review_load bigint, fraud_count bigint, bad_rate_pct double, fraud_tpv double"

REVIEW_QUEUE = StageTable("review_queue", "csv", _QUEUE_SCHEMA)
WORKBOOK_QUEUE = StageTable(
    "workbook_queue", "csv", f"{_QUEUE_SCHEMA}, alert_url string"
)
UNREADABLE_FILES = StageTable(
    "unreadable_files", "json", "source_file string, reason string"
)
HEADER_DRIFT = StageTable(
    "header_drift",
    "json",
    "source_file string, position int, issue string, expected string, actual string, key_column boolean",
)
ALERT_LINKS = StageTable(
    "alert_links", "json", "alert_name string, url string, confirmed boolean"
)
ALERT_NAMES = StageTable("alert_names", "json", "alert_name string")
QUEUE_LABELS = StageTable(
    "queue_labels", "csv", "payment_id string, is_fraud boolean, is_bad boolean"
)

PRECISION = StageTable(
    "precision",
    "csv",
    "time_window string, alert string, total_payments bigint, fraud_payments bigint, precision_pct double",
)
ALERT_QUERIES = StageTable(
    "alert_queries",
    "csv",
    "alert_name string, url string, sql_text string, fetched boolean",
)
INCREMENTAL_VALUE = StageTable(
    "incremental_value",
    "csv",
    f"""alert_name string, timeframe string, status string, {_METRICS_SCHEMA}, monthly_manual_review_load bigint,
    monthly_fraud_tpv double, passes_threshold boolean, error string""",
)
TIMEFRAME_AUDIT = StageTable(
    "timeframe_audit",
    "csv",
    """node_id bigint, timeframe string, alert_name string, field string, original string, action string,
    lower_bound timestamp, upper_bound timestamp, reason string""",
)

REPLAY_JOBS = StageTable(
    "replay_jobs",
    "json",
    "job string, url string, timeframe string, name string, sql_text string, start_at timestamp, end_at timestamp",
)
REPLAY_RESULTS = StageTable(
    "replay_results",
    "json",
    f"url string, timeframe string, name string, {_METRICS_SCHEMA}, failed boolean, error string, job string",
    partition_by=("job",),
)
SAVED_SQL_VALUE = StageTable(
    "saved_sql_value",
    "csv",
    f"""alert_name string, timeframe string, url string, status string, {_METRICS_SCHEMA}, monthly_manual_review_load bigint,
    monthly_fraud_tpv double, passes_threshold boolean, escalated boolean, error string""",
)
AGREEMENT = StageTable(
    "agreement",
    "json",
    """alert_name string, timeframe string, status string, matched_both bigint, sql_only bigint, tree_only bigint,
    sql_only_fraud bigint, tree_only_fraud bigint, reason string""",
)
DISAGREEMENTS = StageTable(
    "disagreements",
    "parquet",
    "alert_name string, timeframe string, payment_id string, side string, is_fraud boolean",
)
GATE_HISTORY = StageTable(
    "gate_history",
    "parquet",
    f"""alert_name string, timeframe string, status string, {_METRICS_SCHEMA}, passes_threshold boolean, qualified boolean,
    escalated boolean, error string, run_date date""",
)

RULE_CANDIDATES = StageTable(
    "rule_candidates",
    "json",
    """alert_name string, slug string, stats_timeframe string, fully_mappable boolean, is_skeleton boolean,
    rule_json string""",
)
RULE_DOCUMENTS = StageTable(
    "rule_documents",
    "json",
    "name string, priority int, conditions variant, event variant, _conversion_notes variant, rule string",
    partition_by=("rule",),
)
LEARNED_RULES = StageTable(
    "learned_rules",
    "json",
    "name string, priority int, conditions variant, event variant",
)
INVALID_RULES = StageTable(
    "invalid_rules", "json", "rule_id bigint, problems array<string>"
)

RECOMMENDATIONS = StageTable(
    "recommendations",
    "json",
    """alert_name string,
    windows array<struct<time_window:string,total_payments:bigint,fraud_payments:bigint,precision:string>>,
    timeframes array<struct<label:string,monthly_load:bigint,bad_rate:string,monthly_tpv:string,passes:boolean>>,
    sql_text string, rule_status string, rule_json string""",
)
REPORT_SECTIONS = StageTable(
    "report_sections",
    "json",
    "alert_name string, position int, section string, body string",
)
DELIVERY_RECEIPTS = StageTable("delivery_receipts", "json", RECEIPTS_SCHEMA)
RUN_SUMMARY = StageTable(
    "run_summary",
    "json",
    """run_date string, status string, alerts_evaluated bigint, alerts_qualified bigint, alerts_replayed bigint,
    alerts_failed bigint, alerts_skipped bigint, alerts_escalated bigint, rules_written bigint,
    rules_fully_mappable bigint""",
)
REACH_SKETCHES = StageTable(
    "reach_sketches", "parquet", "alert string, week date, pairs bigint, sketch binary"
)

REVIEW_MODEL = "review_model"
FRAUD_MODEL = "fraud_model"
FRAUD_MODEL_QUALITY = "fraud_model_quality.json"
CONVERSION_REPORT = "conversion_report.md"
REPORT = "report.md"
SAVED_SQL_REPORT = "saved_sql_report.md"
HISTORY_REPORT = "escalation_history.md"
DELIVERY_REPORT = "delivery.md"
PROGRESS = "progress.json"
