"""Reference SQL by job name, for the jobs whose result plain SQL can state.

The statements run on DuckDB over views named after the input tables.
"""

from tributary.plans import cdc, customers, erasure, lake, streams, topics

ORACLE_SQL = {
    "change_counts": cdc.CHANGE_COUNTS_SQL,
    "cdc_table_filter": cdc.CDC_TABLE_FILTER_SQL,
    "cdc_transaction_summary": cdc.CDC_TRANSACTION_SUMMARY_SQL,
    "hot_key_changes_top": cdc.HOT_KEY_CHANGES_TOP_SQL,
    "topic_offset_ranges": topics.TOPIC_OFFSET_RANGES_SQL,
    "topic_head": topics.TOPIC_HEAD_SQL,
    "duplicate_delivery_report": topics.DUPLICATE_DELIVERY_REPORT_SQL,
    "crm_customer_extract": customers.CRM_CUSTOMER_EXTRACT_SQL,
    "customer_field_profile": customers.CUSTOMER_FIELD_PROFILE_SQL,
    "lake_customer_load": lake.LAKE_CUSTOMER_LOAD_SQL,
    "lake_transactions_load": lake.LAKE_TRANSACTIONS_LOAD_SQL,
    "cdc_unwrap": cdc.CDC_UNWRAP_SQL,
    "cdc_history_stream": cdc.CDC_HISTORY_SQL,
    "cdc_replica_stream": cdc.CUSTOMER_REPLICA_SQL,
    "history_to_current": cdc.HISTORY_TO_CURRENT_SQL,
    "customer_scd2_history": cdc.CUSTOMER_SCD2_HISTORY_SQL,
    "customer_point_in_time": cdc.CUSTOMER_POINT_IN_TIME_SQL,
    "cdc_decode": cdc.CDC_DECODE_SQL,
    "replica_snapshot_reconcile": cdc.REPLICA_SNAPSHOT_RECONCILE_SQL,
    "loyalty_card_replica": cdc.LOYALTY_CARD_REPLICA_SQL,
    "card_holders_current": cdc.CARD_HOLDERS_CURRENT_SQL,
    "out_of_order_changes": cdc.OUT_OF_ORDER_CHANGES_SQL,
    "tombstone_pairing_check": cdc.TOMBSTONE_PAIRING_CHECK_SQL,
    "topic_latest_per_key": topics.TOPIC_LATEST_PER_KEY_SQL,
    "topic_backfill_range": topics.TOPIC_BACKFILL_RANGE_SQL,
    "customer_constraint_check": customers.CUSTOMER_CONSTRAINT_CHECK_SQL,
    "db_upsert_from_json": customers.DB_UPSERT_FROM_JSON_SQL,
    "cdc_table_diff": customers.CDC_TABLE_DIFF_SQL,
    "lake_customer_load_by_state": lake.LAKE_CUSTOMER_LOAD_BY_STATE_SQL,
    "purchases_with_customer_version": lake.PURCHASES_WITH_CUSTOMER_VERSION_SQL,
    "customer_topic_to_lake": streams.CUSTOMER_TOPIC_TO_LAKE_SQL,
    "customer_topic_preview": streams.CUSTOMER_TOPIC_TO_LAKE_SQL,
    "txn_topic_preview": streams.TXN_TOPIC_PREVIEW_SQL,
    "topic_quarantine_split": streams.TOPIC_QUARANTINE_SPLIT_SQL,
    "purchases_per_hour_stream": streams.PURCHASES_PER_HOUR_SQL,
    "change_rate_per_minute_stream": streams.CHANGE_RATE_PER_MINUTE_SQL,
    "lake_customer_merge": lake.LAKE_CUSTOMER_MERGE_SQL,
    "lake_customer_version_read": lake.LAKE_CUSTOMER_VERSION_TWO_SQL,
    "lake_customer_as_of_read": lake.LAKE_CUSTOMER_VERSION_TWO_SQL,
    "lake_version_compaction": lake.LAKE_CUSTOMER_MERGE_SQL,
    "lake_customer_file_withdraw": lake.LAKE_CUSTOMER_FILE_WITHDRAW_SQL,
    "lake_merge_file_stats": lake.LAKE_MERGE_FILE_STATS_SQL,
    "customer_purchases": lake.CUSTOMER_PURCHASES_SQL,
    "cdc_route_tables": cdc.CDC_ROUTE_TABLES_SQL,
    "schema_change_log": cdc.SCHEMA_CHANGE_LOG_SQL,
    "card_tier_summary": cdc.CARD_TIER_SUMMARY_SQL,
    "replica_include_list_stream": cdc.REPLICA_INCLUDE_LIST_SQL,
    "purchase_enrichment_stream": streams.PURCHASE_ENRICHMENT_SQL,
    "deleted_customer_erasure": erasure.DELETED_CUSTOMER_ERASURE_SQL,
    "topic_lag_per_partition": topics.TOPIC_LAG_PER_PARTITION_SQL,
}
