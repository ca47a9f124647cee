"""Desk-wide thresholds and model parameters, with the desk's standard defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DeskSettings:
    # Pull-through model: shrinkage prior (locks), clip band, training window.
    shrink_k: int = 40
    pt_floor: float = 0.05
    pt_ceiling: float = 0.99
    default_pt: float = 0.75
    train_months: int = 12
    beta_min_variance: float = 1e-8
    # Risk: effective duration used when no better source exists.
    default_duration: float = 5.20
    # Nightly restatement window (days before as_of).
    restate_days: int = 5
    # Hedge policy.
    coverage_low: float = 0.70
    coverage_high: float = 1.20
    net_dv01_limit: float = 0.05
    # Quality gates.
    gate_default_pt_share: float = 0.20
    gate_ptwlv_shock: float = 0.35
    # Lock events: a margin give at or below this many points is an economic soft fallout.
    soft_fallout_give_pts: float = -0.25
    # End-of-day TBA marks are stamped at this UTC hour of their date.
    eod_mark_hour_utc: int = 20
    # Intraday print cadence in minutes.
    print_minutes: int = 15


DEFAULTS = DeskSettings()
