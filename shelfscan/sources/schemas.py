"""Declared schemas for all tables. The first column of each table is its primary key or a foreign key."""

# Tables in a database instance.
INSTANCE_TABLES = {
    "scans": """
        id bigint, store_id bigint, created_at timestamp_ntz, selected_category_id bigint,
        active_realogram_id bigint, status string, has_report boolean, provided_values string""",
    "scan_files": "scan_id bigint, file_id bigint, file_type string",
    "image_files": "file_id bigint, original_filename string, content binary",
    "realogram_bays": "realogram_id bigint, bay_id bigint",
    "compliance_reports": """
        id bigint, realogram_id bigint, section_id bigint, section_name string, store_planogram_id bigint,
        planogram_id bigint, aisle_name string, scan_created_date date, compliance_rate double,
        facing_compliance_rate double, sequence_compliance_rate double, initial_pre_compliance double,
        compliance_rates string""",
    "daily_compliance": """
        store_planogram_id bigint, compliance_date date, pre_osa double, post_osa double, pre_compliance double,
        post_compliance double, facing_compliance double, sequence_pre_compliance double,
        sequence_post_compliance double, initial_pre_compliance double""",
    "majority_logs": "id bigint, store_planogram_id bigint, scan_created_date date, log_data string",
    "planograms": """
        id bigint, name string, category_id bigint,
        sections array<struct<id: bigint, products: array<struct<action: string, merch_method: string>>>>""",
    "store_planograms": "id bigint, planogram_id bigint, store_id bigint",
    "master_data": "id bigint, kind string, name string",
}

# Scan copy requests and the mapping files written by previous runs.
RUN_TABLES = {
    "copy_runs": """
        run_id bigint, started_at timestamp_ntz, copy_mode string, target_store_id bigint, scan_ids string,
        picks string, checkpoint_json string,
        calls array<struct<batch: bigint, attempt: int, stage: string, item_id: bigint, ok: boolean, error: string>>""",
    "scan_mappings": """
        run_id bigint, file_name string, written_at timestamp_ntz, line_no bigint, source_scan_id bigint,
        target_scan_id bigint""",
}

TABLES = INSTANCE_TABLES | RUN_TABLES

# `image_files` plus the index columns added by this library, which are null in files from other writers.
FILE_STORE_SCHEMA = TABLES["image_files"] + ", byte_count bigint, sha256 string"

_OUTCOME_COLUMNS = """
    run_id bigint, copy_mode string, store_id bigint, source_scan_id bigint, batch bigint, captured_at bigint,
    status string, reason string, target_scan_id bigint"""
_NEW_SCAN_COLUMNS = "source_file_ids array<bigint>, upload_ids array<bigint>, payload_keys array<string>, payload string"
# Populated only for web service copies: the address of the service that issued the IDs, and the upload hashes.
_SERVICE_COLUMNS = "target_service string, image_sha256 array<string>"

# Per-scan outcomes from a copy, from an interrupted run's checkpoint, and from each numbered follow-up.
LEDGERS = {
    "copy_ledger": f"{_OUTCOME_COLUMNS}, {_NEW_SCAN_COLUMNS}, {_SERVICE_COLUMNS}",
    "checkpoint_ledger": _OUTCOME_COLUMNS,
    "follow_up_ledger": f"{_OUTCOME_COLUMNS}, {_NEW_SCAN_COLUMNS}, {_SERVICE_COLUMNS}, follow_up int",
}

# A target also stores each file's type and the tables that track copy job progress.
TARGET_TABLES = (
    TABLES
    | LEDGERS
    | {
        "image_files": f"{FILE_STORE_SCHEMA}, file_type string",
        "file_uploads": "file_id bigint, upload_id bigint",
        "service_calls": """
        run_id bigint, copy_mode string, store_id bigint, follow_up int, batch bigint, attempt int, stage string,
        item_id bigint, called_at timestamp, ok boolean, error string, answer string, target_service string,
        source_service string, work_id bigint, new_id bigint, byte_count bigint, sha256 string,
        request struct<
            captured_at: bigint, source_file_ids: array<bigint>, upload_ids: array<bigint>,
            image_sha256: array<string>, payload_keys: array<string>, payload: string>""",
        "rejected_requests": "run_id bigint, reason string, scan_ids string",
        "finished_runs": "run_id bigint",
    }
)
