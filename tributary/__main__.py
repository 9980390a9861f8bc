"""Run one job from the command line.

    python -m tributary JOB DATA_DIR [--out PATH] [--show N] [--master URL] [--shared-dir PATH]

JOB is a job name (``python -m tributary --list`` prints them); DATA_DIR is
the folder holding the input tables.  With ``--out`` the result is written
as Parquet; otherwise ``--show`` rows are printed.  Jobs that write tables
or checkpoints use the session's ``spark.checkpoint.dir``; ``--shared-dir`` sets it
for this run (a folder every executor can reach).
"""

from __future__ import annotations

import argparse
import sys

from tributary.plans import cdc, customers, erasure, lake, purchases, streams, topics

JOBS = {
    "card_holders_current": cdc.card_holders_current,
    "card_tier_summary": cdc.card_tier_summary,
    "category_daily_revenue": purchases.category_daily_revenue,
    "cdc_decode": cdc.cdc_decode,
    "cdc_envelope_encode": customers.cdc_envelope_encode,
    "cdc_history": cdc.cdc_history,
    "cdc_history_stream": streams.cdc_history_stream,
    "cdc_lag_percentiles": cdc.cdc_lag_percentiles,
    "cdc_replica_stream": streams.cdc_replica_stream,
    "cdc_route_tables": cdc.cdc_route_tables,
    "cdc_snapshot_capture": customers.cdc_snapshot_capture,
    "cdc_table_diff": customers.cdc_table_diff,
    "cdc_table_filter": cdc.cdc_table_filter,
    "cdc_transaction_summary": cdc.cdc_transaction_summary,
    "cdc_unwrap": cdc.cdc_unwrap,
    "change_counts": cdc.change_counts,
    "change_rate_per_minute_stream": streams.change_rate_per_minute_stream,
    "crm_customer_extract": customers.crm_customer_extract,
    "customer_constraint_check": customers.customer_constraint_check,
    "customer_field_profile": customers.customer_field_profile,
    "customer_point_in_time": cdc.customer_point_in_time,
    "customer_purchases": lake.customer_purchases,
    "customer_purchases_fanout": lake.customer_purchases_fanout,
    "customer_replica": cdc.customer_replica,
    "customer_scd2_history": cdc.customer_scd2_history,
    "customer_spend_summary": purchases.customer_spend_summary,
    "customer_topic_preview": streams.customer_topic_preview,
    "customer_topic_publish": customers.customer_topic_publish,
    "customer_topic_to_lake": streams.customer_topic_to_lake,
    "daily_active_customers_approx": purchases.daily_active_customers_approx,
    "db_upsert_from_json": customers.db_upsert_from_json,
    "distinct_keys_approx": cdc.distinct_keys_approx,
    "duplicate_delivery_report": topics.duplicate_delivery_report,
    "file_schema_inference": topics.file_schema_inference,
    "history_to_current": cdc.history_to_current,
    "hot_key_changes_top": cdc.hot_key_changes_top,
    "ingest_time_tag": topics.ingest_time_tag,
    "deleted_customer_erasure": erasure.deleted_customer_erasure,
    "lake_customer_as_of_read": lake.lake_customer_as_of_read,
    "lake_customer_file_withdraw": lake.lake_customer_file_withdraw,
    "lake_customer_load": lake.lake_customer_load,
    "lake_customer_load_by_state": lake.lake_customer_load_by_state,
    "lake_customer_merge": lake.lake_customer_merge,
    "lake_customer_version_read": lake.lake_customer_version_read,
    "lake_customer_versions": lake.lake_customer_versions,
    "lake_merge_file_stats": lake.lake_merge_file_stats,
    "lake_transactions_load": lake.lake_transactions_load,
    "lake_version_compaction": lake.lake_version_compaction,
    "loyalty_card_replica": cdc.loyalty_card_replica,
    "out_of_order_changes": cdc.out_of_order_changes,
    "purchase_amount_drift": purchases.purchase_amount_drift,
    "purchase_barcode_validation": purchases.purchase_barcode_validation,
    "purchase_dedup": purchases.purchase_dedup,
    "purchase_enrichment_stream": streams.purchase_enrichment_stream,
    "purchase_late_arrivals": purchases.purchase_late_arrivals,
    "purchases_per_hour_stream": streams.purchases_per_hour_stream,
    "purchases_with_customer_version": lake.purchases_with_customer_version,
    "purchases_with_replica_customer": purchases.purchases_with_replica_customer,
    "record_row_ids": topics.record_row_ids,
    "replica_include_list_stream": streams.replica_include_list_stream,
    "replica_snapshot_reconcile": cdc.replica_snapshot_reconcile,
    "schema_change_log": cdc.schema_change_log,
    "synthetic_customers": customers.synthetic_customers,
    "synthetic_transactions": customers.synthetic_transactions,
    "tombstone_pairing_check": cdc.tombstone_pairing_check,
    "top_customers_by_spend": purchases.top_customers_by_spend,
    "topic_backfill_range": topics.topic_backfill_range,
    "topic_head": topics.topic_head,
    "topic_lag_per_partition": topics.topic_lag_per_partition,
    "topic_latest_per_key": topics.topic_latest_per_key,
    "topic_offset_ranges": topics.topic_offset_ranges,
    "topic_quarantine_split": topics.topic_quarantine_split,
    "topic_schema_discovery": topics.topic_schema_discovery,
    "txn_topic_preview": streams.txn_topic_preview,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m tributary", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shared-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR")
    from tributary.session import build_session

    extra = {"spark.checkpoint.dir": args.shared_dir} if args.shared_dir else None
    spark = build_session(args.master, extra=extra)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
