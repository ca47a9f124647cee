"""Declared schemas of the raw feeds (DDL strings), used for explicit-schema reads and casts."""

from __future__ import annotations

from pyspark.sql.types import StructType

FEEDS = {
    "rate_locks": (
        "lock_id string, loan_id string, lock_ts timestamp, expire_ts timestamp, "
        "original_upb decimal(18,2), note_rate decimal(8,5), product string, purpose string, "
        "occupancy string, channel string, coupon_bucket string, lock_net_price decimal(12,6), "
        "borrower_buy_price decimal(12,6), planned_lo_comp_pts decimal(12,6), "
        "planned_orig_cost_pts decimal(12,6), status string, scheduled_close_ts timestamp, facility string"),
    "lock_status_history": (
        "lock_id string, status_ts timestamp, status string, upb decimal(18,2), "
        "net_price_current decimal(12,6), days_to_expire int, borrower_buy_price decimal(12,6), "
        "lock_net_price decimal(12,6), source_system string"),
    "lock_events": (
        "event_id bigint, event_ts timestamp, ingested_ts timestamp, lock_id string, loan_id string, "
        "prior_lock_id string, chain_id string, event_type string, event_reason string, "
        "src_system string, src_event_id string, status_before string, status_after string, "
        "upb decimal(18,2), upb_before decimal(18,2), upb_after decimal(18,2), "
        "note_rate_before decimal(8,4), note_rate_after decimal(8,4), "
        "borrower_buy_before decimal(12,6), borrower_buy_after decimal(12,6), "
        "lock_net_before decimal(12,6), lock_net_after decimal(12,6), fee_charged_usd decimal(18,2), "
        "fee_policy_usd decimal(18,2), extension_days int, soft_fallout_ind boolean"),
    "funded_loans": (
        "loan_id string, lock_id string, fund_ts timestamp, funded_upb decimal(18,2), "
        "note_rate decimal(8,5), facility string"),
    "warehouse_draws": (
        "draw_id bigint, loan_id string, facility string, fund_date date, repay_date date, "
        "draw_upb decimal(18,2), warehouse_rate decimal(8,6)"),
    "loan_sales": (
        "sale_id bigint, loan_id string, sale_date date, investor string, route string, "
        "sold_upb decimal(18,2), sale_price_pts decimal(12,6), srp_pts decimal(12,6), "
        "llpa_pts decimal(12,6), gfee_pts decimal(12,6), file_fee_usd decimal(18,2), "
        "msr_fv_pts decimal(12,6), servicing_retained boolean, pairoff_pnl_usd decimal(18,2), "
        "lo_comp_pts decimal(12,6), orig_cost_pts decimal(12,6)"),
    "execution_quotes": (
        "loan_id string, route string, quote_ts timestamp, net_price_pts decimal(12,6), includes_msr boolean"),
    "loan_eligibility": (
        "loan_id string, event_type string, lock_id string, as_of_ts timestamp, as_of_date date, "
        "occupancy string, property_type string, note_structure string, fico int, ltv decimal(8,4), "
        "cltv decimal(8,4), dti decimal(8,4), llpa_pts decimal(12,6), property_state string"),
    "hedge_trades": (
        "trade_id bigint, trade_ts timestamp, coupon_bucket string, side string, notional decimal(18,2), "
        "price_pts decimal(12,6), pairoff_ts timestamp, pairoff_price_pts decimal(12,6), counterparty string"),
    "tba_marks": (
        "as_of_date date, coupon_bucket string, print_ts timestamp, tba_price_pts decimal(12,6), "
        "tba_eff_duration decimal(8,4)"),
    "macro_observations": (
        "series_id string, obs_date date, value double, is_missing boolean, pulled_ts timestamp"),
    "credit_line_terms": (
        "facility string, effective_from date, committed_capacity decimal(18,2), advance_rate decimal(8,4), "
        "spread_bps decimal(8,2), lender_name string"),
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(FEEDS[name])
