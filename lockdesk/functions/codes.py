"""Code domains and normalisation.

Feeds deliver snake-case codes with stray case and spaces; every comparison goes through
``code()`` so ``' Fallen_Out'`` and ``'fallen_out'`` are the same status.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lock life-cycle stages in order; a later stage wins a tie on the status timestamp.
STATUS_ORDER = ("locked", "approved", "ctc", "scheduled", "funded", "fallen_out", "expired", "sold")
OPEN_STATUSES = ("locked", "approved", "ctc", "scheduled")
TERMINAL_STATUSES = ("fallen_out", "expired", "sold")
FALLOUT_STATUSES = ("fallen_out", "expired")
RESOLVED_STATUSES = ("fallen_out", "expired", "funded", "sold")

CHANNELS = ("retail", "direct", "wholesale", "correspondent", "jv")
PURPOSES = ("purchase", "rate_term_refi", "cashout")
EVENT_TYPES = ("lock", "relock", "status", "renegotiate", "extend", "fund", "fallout", "sale")
SIDES = ("SELL", "BUY")

# Channel and purpose groups of the desk's dimensions.
CHANNEL_GROUPS = {"direct": "retail", "retail": "retail", "wholesale": "third_party",
                  "correspondent": "third_party", "jv": "partner"}
PURPOSE_GROUPS = {"purchase": "purchase", "rate_term_refi": "refi", "cashout": "refi"}

# Right-closed price-move buckets in points: (upper bound, name); above the last is otm_deep.
ITM_BOUNDS = ((Decimal("-0.75"), "itm_deep"), (Decimal("-0.25"), "itm"),
              (Decimal("0.25"), "atm"), (Decimal("0.75"), "otm"))


def code(c) -> Column:
    """Trimmed, lower-cased code."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def side(c) -> Column:
    """Trimmed, upper-cased trade side."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def side_sign(side_col: Column) -> Column:
    """+1 for a short (SELL), -1 for a long (BUY); null for anything else."""
    return F.when(side_col == "SELL", F.lit(1)).when(side_col == "BUY", F.lit(-1))


def status_rank(status: Column) -> Column:
    """1..8 along the life cycle, 0 for an unknown status."""
    return F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), status).cast("int")


def itm_bucket(move: Column) -> Column:
    """Right-closed ITM bucket of a price move in points."""
    expr = None
    for bound, name in ITM_BOUNDS:
        cond = move <= F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.when(move.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise("otm_deep"))


def mapped(c: Column, mapping: dict) -> Column:
    """Look a code up in a small literal mapping; unmapped values give null."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(F.lit(None).cast("string"))
