"""Metric views: named measures at date grain and semi-additive monthly rollups.

Balances (UPB, PTWLV, econ, DV01) take the last date's value above date grain; flows (P&L,
pair-off cash) sum; ratios are recomputed from the rolled-up numerators and denominators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ratios import safe_div
from .attribution import COMPONENTS


def metrics_daily_position(rollup: DataFrame) -> DataFrame:
    """Per date: locked UPB, PTWLV, HFS, net MTM and coverage ratios in percent."""
    return rollup.select("as_of_date", F.col("gross_locked_upb").alias("locked_upb"), "ptwlv_usd", "hfs_upb_usd",
                         "net_mtm_usd", (F.col("pt_coverage") * 100.0).alias("pt_coverage_pct"),
                         (F.col("duration_coverage") * 100.0).alias("duration_coverage_pct"),
                         (F.col("net_dv01_pct") * 100.0).alias("net_dv01_pct"))


def _month_edges(df: DataFrame) -> DataFrame:
    m = F.trunc("as_of_date", "month")
    # Months hold a bounded number of dates, and the window sees date-grain rows only.
    w = Window.partitionBy(m)
    return (df.withColumn("month", m)
              .withColumn("_first", F.min("as_of_date").over(w))
              .withColumn("_last", F.max("as_of_date").over(w)))


def monthly_attribution(daily: DataFrame) -> DataFrame:
    """Per month: econ_sod of the first date, econ_eod of the last, flows summed."""
    d = _month_edges(daily)
    flows = ["d_econ", *COMPONENTS, "pnl_residual", "hedge_pnl_usd", "net_desk_pnl_usd"]
    g = d.groupBy("month").agg(
        F.max(F.when(F.col("as_of_date") == F.col("_first"), F.col("econ_sod"))).alias("econ_sod"),
        F.max(F.when(F.col("as_of_date") == F.col("_last"), F.col("econ_eod"))).alias("econ_eod"),
        *[F.sum(c).alias(c) for c in flows])
    return g.withColumn("hedge_offset_ratio", safe_div(-F.col("hedge_pnl_usd"), F.col("pnl_market") + F.col("pnl_pt_revision")))


def semi_additive_rollup(rollup: DataFrame, hedge: DataFrame) -> DataFrame:
    """Monthly position: balances of each month's last date, hedge flows summed, ratios rebuilt."""
    d = _month_edges(rollup)
    bal = ["ptwlv_usd", "hfs_upb_usd", "hedge_short_usd", "pipeline_dv01_usd", "hedge_dv01_usd"]
    last = d.where(F.col("as_of_date") == F.col("_last")).select("month", F.col("as_of_date").alias("last_date"), *bal)
    fl = (hedge.groupBy(F.trunc("as_of_date", "month").alias("month"))
               .agg(F.sum("hedge_pnl_usd").alias("hedge_pnl_usd"), F.sum("pairoff_usd").alias("pairoff_usd")))
    j = last.join(fl, "month", "left")
    return j.select("month", "last_date", *bal, "hedge_pnl_usd", "pairoff_usd",
                    safe_div(F.col("hedge_short_usd"), F.col("ptwlv_usd") + F.col("hfs_upb_usd")).alias("pt_coverage"),
                    safe_div(F.col("hedge_dv01_usd"), F.col("pipeline_dv01_usd")).alias("duration_coverage"))


def loan_dimensions() -> dict[str, Column]:
    """What a request on loan economics can group by."""
    month = lambda c: F.trunc(F.to_date(c), "month")
    return {"sale_month": month("sale_date"), "lock_month": month("lock_ts"),
            **{c: F.col(c) for c in ("channel", "product", "purpose")}}


def loan_measures() -> dict[str, tuple[Column, Column | None, float]]:
    """Each measure as numerator, denominator and factor; without a denominator it is a sum."""
    upb = F.col("sold_upb").cast("double")
    weighted = {"locked_margin_bps": F.col("p_lock") - F.col("p_buy"), "slippage_bps": F.col("slippage_pts"),
                "hedge_bps": F.col("pairoff_pts"), "carry_bps": F.col("carry_pts"), "srp_bps": F.col("srp")}
    return {"sold_upb": (upb, None, 1.0), "gos_usd": (F.col("gos_usd"), None, 1.0), "gos_bps": (F.col("gos_usd"), upb, 10_000.0),
            **{name: (upb * x, upb, 100.0) for name, x in weighted.items()}}


def metric_query(gos: DataFrame, requests: dict[str, tuple[list[str], list[str]]]) -> DataFrame:
    """One row per request, group and measure, from requests that name dimensions and measures.

    All requests share one aggregate with a grouping set each.  Only sums are grouped; a ratio is divided at the
    grain that was asked for, and is null where its denominator is zero.  Unknown names raise ``ValueError``.
    """
    dims, measures = loan_dimensions(), loan_measures()
    for name, (by, wanted) in requests.items():
        unknown = [*(set(by) - set(dims)), *(set(wanted) - set(measures))]
        if unknown:
            raise ValueError(f"request {name}: unknown {', '.join(sorted(unknown))}")
    names = list(dims)
    rows = gos.select(*[c.alias(n) for n, c in dims.items()], *[c.cast("double").alias(f"{m}_{part}") for m, parts in measures.items()
                                                               for part, c in zip(("num", "den"), parts) if c is not None])
    sets = sorted({tuple(n for n in names if n in by) for by, _ in requests.values()})
    sums = [F.sum(c).alias(c) for c in rows.columns if c not in names]
    grouped = rows.groupingSets([[F.col(n) for n in s] for s in sets], *map(F.col, names)).agg(F.grouping_id().alias("_set"), *sums)

    def answers(by: list[str], wanted: list[str], request: str) -> Column:
        left_out = sum(1 << i for i, n in enumerate(reversed(names)) if n not in by)
        value = lambda m: (F.col(f"{m}_num") if measures[m][1] is None else
                           measures[m][2] * safe_div(F.col(f"{m}_num"), F.col(f"{m}_den")))
        cells = [F.struct(F.lit(request).alias("request"), F.lit(m).alias("measure"), value(m).alias("value")) for m in dict.fromkeys(wanted)]
        return F.when(F.col("_set") == left_out, F.array(*cells))

    found = F.flatten(F.array_compact(F.array(*[answers(by, wanted, r) for r, (by, wanted) in requests.items()])))
    return grouped.select(*names, F.explode(found).alias("a")).select("a.request", *names, "a.measure", "a.value")
