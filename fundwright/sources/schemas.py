"""Explicit schemas for the warehouse tables, to avoid schema inference on read."""

FUND_ATTRIBUTES = {
    "fund_status": "string",
    "fund_commencement_date": "date",
    "fund_category": "string",
    "fund_family_number": "string",
    "fund_family_description": "string",
    "fund_type": "string",
    "asset_manager_number": "string",
    "reg28_compliant": "boolean",
    "fund_range_option": "string",
    "bda_number": "string",
    "price_source": "string",
    "total_expense_ratio": "decimal(9,6)",
    "asset_manager_description": "string",
}
_FUND_ATTRIBUTES_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in FUND_ATTRIBUTES.items()
)

SCHEMAS = {
    "fund_tx": """
        policy_id bigint, product_id bigint, fund_id bigint, unit_holder_id bigint,
        price_date date, policy_transaction_number string, transaction_reference_number string,
        gross_amount decimal(18,2), net_amount decimal(18,2), transaction_sub_type_code string,
        ref_type string, transaction_type_code string, loaded_at timestamp""",
    "monthly_tx": """
        policy_id bigint, unit_holder_id bigint, product_id bigint, effective_date date,
        gross_amount decimal(18,2), contribution_type string, transaction_type string,
        manco_type string""",
    "policy_broker": "policy_id bigint, broker_id bigint, start_date date, end_date date",
    "policy_attrs": """
        version_id bigint, policy_id bigint, policy_creation_date date, wrap_fund_name string,
        start_date date, end_date date""",
    "entities": """
        entity_id bigint, db_name string, kind string, natural_key string, user_role string,
        manager_code string""",
    "dated_links": """
        link_id bigint, kind string, consultant_id bigint, broker_id bigint, user_id bigint,
        unit_holder_id bigint, portfolio_id bigint, fund_id bigint, back_relation string,
        channel string, start_date date, end_date date""",
    "fund_attrs": f"""
        version_id bigint, batch_id string, load_action smallint, fund_id bigint, start_date date,
        end_date date, provider string, data_source string, {_FUND_ATTRIBUTES_DDL}, hash_key string""",
    "fund_stage": f"""
        stage_id bigint, batch_id string, is_valid boolean, fund_id bigint, effective_date date,
        provider string, data_source string, {_FUND_ATTRIBUTES_DDL}, hash_key string""",
    "lookups": """
        lookup_key string, kind string, sub_type_code string, type_code string,
        transaction_type_code string, group_name string, subject string, trigger_type string,
        subject_begins_with string, subject_ends_with string, runtime_state string,
        full_date date""",
    "queue_messages": """
        message_id bigint, queue_name string, message_state string, enqueued_time timestamp,
        dead_letter_reason string, body binary""",
    "workspace_logs": """
        log_id bigint, kind string, logged_at timestamp, ingested_at timestamp, message string,
        trigger_type string, trigger_parameters string, run_id string, retry_of string,
        job_name string, run_status string, running_count int, run_limit int,
        active_messages int""",
    "api_extracts": "file_name string, landed_at timestamp, file_text string",
}
