"""Command-line runner: ``python -m paywatch <job> <source_dir> [--out DIR | --show N]``.

Runs one job over a folder of topic dumps and either writes its result as
Parquet (overwriting ``--out``) or prints its first rows. Under spark-submit,
ship the package with ``--py-files`` and leave ``--master`` to spark-submit.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paywatch.plans import (accounts, alerts, cards, decoding, hosts, ingest, networks, reference, reports, screening,
                            sharing, streams, synthetic)
from paywatch.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "decode_transfers": decoding.decode_transfers,
    "decode_card_transactions": decoding.decode_card_transactions,
    "decode_clients": decoding.decode_clients,
    "decode_blacklist_updates": decoding.decode_blacklist_updates,
    "decode_accounts": decoding.decode_accounts,
    "decode_cards": decoding.decode_cards,
    "malformed_transfers": decoding.malformed_transfers,
    "malformed_card_transactions": decoding.malformed_card_transactions,
    "malformed_clients": decoding.malformed_clients,
    "rejects_by_reason_daily": decoding.rejects_by_reason_daily,
    "ingest_feeds": ingest.ingest_feeds,
    "blacklist_current": screening.blacklist_current,
    "blacklist_current_upsert": screening.blacklist_current_upsert,
    "blacklist_flag_history": screening.blacklist_flag_history,
    "blacklist_flapping_accounts": screening.blacklist_flapping_accounts,
    "blacklist_exposure_hops": screening.blacklist_exposure_hops,
    "transfer_screening": screening.transfer_screening,
    "transfer_screening_debtor": screening.transfer_screening_debtor,
    "transfer_screening_both_parties": screening.transfer_screening_both_parties,
    "transfer_screening_asof": screening.transfer_screening_asof,
    "transfer_blacklist_join": screening.transfer_blacklist_join,
    "transfer_unmatched": screening.transfer_unmatched,
    "transfer_route_summary": screening.transfer_route_summary,
    "transfer_deduplicated": screening.transfer_deduplicated,
    "debtor_blacklisted_transfers": screening.debtor_blacklisted_transfers,
    "top_invalid_creditors": screening.top_invalid_creditors,
    "blacklist_recall": screening.blacklist_recall,
    "circular_transfers": networks.circular_transfers,
    "blacklist_risk_flow": networks.blacklist_risk_flow,
    "account_statements": accounts.account_statements,
    "unusual_transfer_amounts": accounts.unusual_transfer_amounts,
    "client_velocity_alerts": alerts.client_velocity_alerts,
    "card_sequence_alerts": alerts.card_sequence_alerts,
    "card_failure_risk": cards.card_failure_risk,
    "card_decisioning_user_model": cards.card_decisioning_user_model,
    "pseudonymised_topics": sharing.pseudonymised_topics,
    "host_quality_drift": hosts.host_quality_drift,
    "card_client_join": cards.card_client_join,
    "card_unmatched": cards.card_unmatched,
    "card_decision_rejects": cards.card_decision_rejects,
    "client_demo_score": cards.client_demo_score,
    "client_score_user_model": cards.client_score_user_model,
    "decision_rules_validated": cards.decision_rules_validated,
    "apply_decision_table": cards.apply_decision_table,
    "decision_rule_overlap": cards.decision_rule_overlap,
    "rule_hit_counts": cards.rule_hit_counts,
    "card_decisioning": cards.card_decisioning,
    "card_routing_default": cards.card_routing_default,
    "card_decisioning_current_client": cards.card_decisioning_current_client,
    "decision_route_summary": cards.decision_route_summary,
    "client_current": reference.client_current,
    "client_duplicates": reference.client_duplicates,
    "client_portfolio_nested": reference.client_portfolio_nested,
    "flatten_client_tree": reference.flatten_client_tree,
    "encode_reference_records": reference.encode_reference_records,
    "reference_data_compaction": reference.reference_data_compaction,
    "seed_blacklist": reference.seed_blacklist,
    "blacklisted_clients": reference.blacklisted_clients,
    "card_owner_mismatch": reference.card_owner_mismatch,
    "reference_integrity_orphans": reference.reference_integrity_orphans,
    "creditor_daily_inflow": reports.creditor_daily_inflow,
    "posting_delay_profile": reports.posting_delay_profile,
    "late_delivery_report": reports.late_delivery_report,
    "card_error_summary": reports.card_error_summary,
    "client_over_limit_days": reports.client_over_limit_days,
    "approx_amount_quantiles": reports.approx_amount_quantiles,
    "approx_distinct_cards_per_merchant": reports.approx_distinct_cards_per_merchant,
    "generate_clients": synthetic.generate_clients,
    "generate_accounts": synthetic.generate_accounts,
    "generate_cards": synthetic.generate_cards,
    "generate_transfers": synthetic.generate_transfers,
    "generate_card_transactions": synthetic.generate_card_transactions,
    "blacklist_materialize_stream": streams.blacklist_materialize_stream,
    "transfer_screening_stream": streams.transfer_screening_stream,
    "transfers_awaiting_listing": streams.transfers_awaiting_listing,
    "card_decisioning_stream": streams.card_decisioning_stream,
    "card_burst_events": streams.card_burst_events,
    "screened_transfers_hourly": streams.screened_transfers_hourly,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or print its result."""
    parser = argparse.ArgumentParser(prog="paywatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding the topic dumps and lookup tables")
    parser.add_argument("--out", help="write the result as Parquet here (overwrites)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master (omit under spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"paywatch-{args.job}")
    result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
