"""Pull-through model: training labels, cell rates at five levels, shrinkage, grid, scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.asof import Periods
from ..functions.codes import OPEN_STATUSES, RESOLVED_STATUSES, STATUS_ORDER, code, itm_bucket, status_rank
from ..functions.ratios import safe_div
from ..functions.timeutil import as_date, day_end, months_back_start
from ..settings import DEFAULTS, DeskSettings
from ..sources.store import materialize, small_side
from .book import PTS, lock_headers, lock_states

LEAF_KEYS = ["status", "channel", "purpose", "product", "rate_itm_bucket"]
PARENT_KEYS = LEAF_KEYS[:4]
# Cell levels from leaf to whole book: the key columns each level groups on.
LEVELS = (("leaf", LEAF_KEYS), ("no_itm", PARENT_KEYS), ("status_channel", ["status", "channel"]),
          ("status", ["status"]), ("book", []))
PROB = "decimal(8,6)"
TASK_ROWS = 250_000  # of locks and their history that one task sorts


def pt_resolved_locks(locks: DataFrame, history: DataFrame, funded: DataFrame, as_of,
                      settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Training rows: resolved locks of the trailing window with label and last open state.

    A lock is resolved at ``as_of`` when it has a funding, is past expiry, or its as-of status is
    resolved.  Its state is the latest open-status history row before both its resolution and
    the end of ``as_of``; a lock with none trains as ``locked`` with 15 days and no move.
    """
    return pt_resolved_locks_multi(locks, history, funded, [as_of], settings).drop("fit_date")


def pt_resolved_locks_multi(locks: DataFrame, history: DataFrame, funded: DataFrame, fit_dates: list,
                            settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Training rows for several fit dates in one pass, keyed by ``fit_date``.

    Equal, row for row, to ``pt_resolved_locks`` at each date.  A lock stays one row, with its state at every
    date beside each other, until all joins are done, so the dates don't multiply what is shuffled.
    """
    fits = []
    for d in sorted(as_date(d) for d in fit_dates):
        start = months_back_start(d, settings.train_months)
        fits.append((d, dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc), day_end(d)))
    end = F.lit(fits[-1][2])
    parts = _lock_partitions(locks, history)
    fund = (funded.where((F.col("fund_ts") < end) & F.col("lock_id").isNotNull()).select("lock_id", "fund_ts")
                  .repartition(parts, "lock_id").groupBy("lock_id").agg(F.min("fund_ts").alias("first_fund_ts")))
    heads = (lock_headers(locks.where((F.col("lock_ts") >= F.lit(fits[0][1])) & (F.col("lock_ts") < end)))
             .repartition(parts, "lock_id").join(fund, "lock_id", "left"))
    fund_by = lambda cut: F.when(F.col("first_fund_ts") < F.lit(cut), F.col("first_fund_ts"))

    row = F.struct("status_ts", "rank", "net_price_current", "upb", "days_to_expire")
    is_open = F.col("rank").between(1, len(OPEN_STATUSES))
    at_fit = [F.struct(
        F.max(F.when(F.col("status_ts") < F.lit(cut), F.struct("status_ts", "rank")))["rank"].alias("last_rank"),
        F.max(F.when(is_open & (F.col("status_ts") < F.lit(cut))
                     & (F.col("status_ts") < F.coalesce(fund_by(cut), "expire_ts")), row)).alias("s")).alias(f"fit{i}")
        for i, (_, _, cut) in enumerate(fits)]
    rows = history.where(F.col("status_ts") < end).select(
        "lock_id", "status_ts", status_rank(code("status")).alias("rank"), "net_price_current", "upb", "days_to_expire")
    known = _with_history(heads, rows, ["first_fund_ts", "expire_ts"], F.struct(*at_fit), parts=parts)

    each = F.array(*[F.struct(F.lit(d).alias("fit_date"), F.lit(start).alias("start_ts"), F.lit(cut).alias("cut_ts"),
                              fund_by(cut).alias("fund_ts"), F.col(f"found.fit{i}").alias("h"))
                     for i, (d, start, cut) in enumerate(fits)])
    c = known.withColumn("_fit", F.explode(each)).select("*", "_fit.*")
    # A latest row without a status leaves it to the header.
    ended = F.coalesce(F.col("h.last_rank").isin(*[STATUS_ORDER.index(s) + 1 for s in RESOLVED_STATUSES]),
                       F.col("header_status").isin(*RESOLVED_STATUSES))
    move = F.coalesce((F.col("h.s.net_price_current") - F.col("header_lock_net_price")).cast(PTS), F.lit(0).cast(PTS))
    return (c.where((F.col("lock_ts") >= F.col("start_ts")) & (F.col("lock_ts") < F.col("cut_ts")))
             .where(F.col("fund_ts").isNotNull() | (F.col("expire_ts") < F.col("cut_ts")) | ended)
             .select("fit_date", "lock_id", F.col("fund_ts").isNotNull().cast("int").alias("funded_ind"),
                     F.coalesce("fund_ts", "expire_ts").alias("resolve_ts"),
                     F.coalesce(F.get(F.array(*map(F.lit, OPEN_STATUSES)), F.col("h.s.rank") - 1), F.lit("locked")).alias("status"),
                     "channel", "purpose", "product", F.coalesce(F.col("h.s.days_to_expire"), F.lit(15)).alias("days_to_expire"),
                     move.alias("price_move_pts"), itm_bucket(move).alias("rate_itm_bucket"),
                     "original_upb", "lock_ts", "fund_ts", "header_lock_net_price", "header_borrower_buy_price"))


def _lock_partitions(*tables: DataFrame) -> int:
    """All shuffle partitions, or more where ``tables`` have so many rows that tasks would get too large."""
    usual = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-sum(t.count() for t in tables) // TASK_ROWS))


def _with_history(heads: DataFrame, rows: DataFrame, needed: list[str], found: F.Column, often: int = 10_000,
                  parts: int | None = None) -> DataFrame:
    """``heads`` with ``found``, an aggregate of each lock's ``rows`` that also uses the ``needed`` columns of its header.

    Rows meet their header in one shuffle by lock and are aggregated where they are.  Locks of over ``often`` rows
    are few: their headers are broadcast and their rows are aggregated before they are shuffled, so no task gets
    all rows of such a lock.  The others are dealt to ``parts`` tasks, as they are sorted together with their headers:
    in a fixed number of tasks, they would take memory in proportion to the history.
    """
    parts = parts or _lock_partitions(rows)
    busy = F.broadcast(rows.groupBy("lock_id").count().where(F.col("count") > often).select("lock_id"))
    ends = heads.select("lock_id", *needed)
    per_lock = lambda joined, name: joined.groupBy("lock_id").agg(found.alias(name))
    usual = per_lock(rows.join(busy, "lock_id", "left_anti").repartition(parts, "lock_id").join(ends, "lock_id"), "_usual")
    hot = per_lock(rows.join(F.broadcast(ends.join(busy, "lock_id", "left_semi")), "lock_id"), "_hot")
    return (heads.join(usual, "lock_id", "left").join(F.broadcast(hot), "lock_id", "left")
            .withColumn("found", F.coalesce("_usual", "_hot")).drop("_usual", "_hot"))


RESOLVED_COLUMNS = ["lock_id", "funded_ind", "resolve_ts", "status", "channel", "purpose", "product",
                    "days_to_expire", "price_move_pts", "rate_itm_bucket", "original_upb"]


def _level_of_gid() -> F.Column:
    # grouping_id sets bit (4 - i) when key i is rolled up.
    n = len(LEAF_KEYS)
    expr = None
    for name, keys in LEVELS:
        gid = sum(1 << (n - 1 - i) for i, k in enumerate(LEAF_KEYS) if k not in keys)
        cond = F.col("_gid") == gid
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def pt_cells(resolved: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Counts and rates at the five nested levels in one grouping-sets pass.

    Levels are told apart by ``grouping_id`` so a null key value in the data stays its own group.
    ``by`` adds keys present at every level (the fit date when several grids are fitted at once).
    """
    upb = F.col("original_upb")
    funded_upb = F.when(F.col("funded_ind") == 1, upb).otherwise(F.lit(0).cast("decimal(18,2)"))
    agg = (resolved.groupingSets([[F.col(k) for k in (*by, *keys)] for _, keys in LEVELS],
                                 *[F.col(k) for k in (*by, *LEAF_KEYS)])
                   .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_locks"),
                        F.sum(upb).alias("locked_upb"),
                        F.sum(F.col("funded_ind").cast("long")).alias("funded_n"),
                        F.sum(funded_upb).alias("funded_upb")))
    return agg.select(
        *by, _level_of_gid().alias("cell_level"), *LEAF_KEYS, "n_locks",
        F.col("locked_upb").cast("decimal(28,2)").alias("locked_upb"), "funded_n",
        F.col("funded_upb").cast("decimal(28,2)").alias("funded_upb"),
        safe_div(F.col("funded_n"), F.col("n_locks")).alias("pt_count"),
        safe_div(F.col("funded_upb"), F.col("locked_upb")).alias("pt_vol"))


def pt_shrink(cells: DataFrame, settings: DeskSettings = DEFAULTS, by: tuple[str, ...] = ()) -> DataFrame:
    """Blend each leaf's rate with its nearest ancestor's raw rate, then clip.

    Each leaf is exploded to its four ancestor keys and equi-joined (null-safe) to the ancestor
    cells; the nearest level with a rate wins.
    """
    leaf = cells.where(F.col("cell_level") == "leaf")
    anc_cells = cells.where(F.col("cell_level") != "leaf").select(
        *[F.col(b).alias("a_" + b) for b in by],
        F.col("cell_level").alias("a_level"), *[F.col(k).alias("a_" + k) for k in PARENT_KEYS],
        F.col("pt_vol").alias("a_pt"))
    ancestors = []
    for order, (name, keys) in enumerate(LEVELS[1:], start=1):
        ancestors.append(F.struct(F.lit(order).alias("ord"), F.lit(name).alias("lvl"),
                                  *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k)
                                    for k in PARENT_KEYS]))
    ex = leaf.select(*by, *LEAF_KEYS, "n_locks", F.col("pt_vol").alias("pt_raw"),
                     F.explode(F.array(*ancestors)).alias("_a"))
    cond = ([F.col(b) == F.col("a_" + b) for b in by] + [F.col("_a.lvl") == F.col("a_level")]
            + [F.col("_a." + k).eqNullSafe(F.col("a_" + k)) for k in PARENT_KEYS])
    joined = ex.join(anc_cells, cond, "left")
    parent = F.min_by(F.col("a_pt"), F.when(F.col("a_pt").isNotNull(), F.col("_a.ord")))
    per_leaf = (joined.groupBy(*by, *LEAF_KEYS)
                      .agg(F.first("n_locks").alias("n_locks"), F.first("pt_raw").alias("pt_raw"),
                           parent.alias("pt_parent")))
    n = F.col("n_locks").cast("double")
    k = float(settings.shrink_k)
    raw = F.coalesce(F.col("pt_raw"), F.col("pt_parent"))
    blended = (n * raw + F.lit(k) * F.col("pt_parent")) / (n + F.lit(k))
    clipped = F.least(F.lit(settings.pt_ceiling), F.greatest(F.lit(settings.pt_floor), blended))
    return per_leaf.select(*by, *LEAF_KEYS, "n_locks", "pt_raw", "pt_parent",
                           F.when(blended.isNull(), F.lit(None).cast("double")).otherwise(clipped).alias("pt_shrunk"))


def _rate(c) -> F.Column:
    return F.round(c.cast("double"), 6).cast(PROB)


def pt_grid(shrunk: DataFrame, cells: DataFrame, as_of) -> DataFrame:
    """The dated grid: shrunk leaves plus raw parent rows marked by a null ITM bucket.

    ``as_of`` is the fit date, or a ``Column`` naming it when the inputs carry several fits.
    """
    a = as_of if isinstance(as_of, F.Column) else F.lit(as_date(as_of)).cast("date")
    leaves = shrunk.select(a.alias("as_of_date"), *LEAF_KEYS, "n_locks", _rate(F.col("pt_raw")).alias("pt_raw"),
                           _rate(F.col("pt_parent")).alias("pt_parent"),
                           _rate(F.col("pt_shrunk")).alias("pt_forecast"))
    parents = cells.where(F.col("cell_level") == "no_itm").select(
        a.alias("as_of_date"), *PARENT_KEYS, F.lit(None).cast("string").alias("rate_itm_bucket"),
        "n_locks", _rate(F.col("pt_vol")).alias("pt_raw"), F.lit(None).cast(PROB).alias("pt_parent"),
        _rate(F.col("pt_vol")).alias("pt_forecast"))
    return leaves.unionByName(parents)


def pt_beta(resolved: DataFrame, as_of, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Per channel, the unweighted OLS slope of the funded outcome on the price move."""
    y, x = F.col("funded_ind").cast("double"), F.col("price_move_pts").cast("double")
    return (resolved.groupBy("channel")
                    .agg(F.count(F.lit(1)).alias("n_locks"),
                         F.sum("original_upb").cast("decimal(28,2)").alias("locked_upb"),
                         F.avg(y).alias("mean_funded"), F.avg(x).alias("mean_move"),
                         F.covar_pop(y, x).alias("_cov"), F.var_pop(x).alias("_var"))
                    .select(F.lit(as_date(as_of)).cast("date").alias("as_of_date"), "channel", "n_locks",
                            "locked_upb", "mean_funded", "mean_move",
                            F.when(F.coalesce(F.col("_var"), F.lit(0.0)) < settings.beta_min_variance, F.lit(0.0))
                             .otherwise(F.col("_cov") / F.col("_var")).alias("beta")))


def fit_grid(locks, history, funded, as_of, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Resolved locks -> cells -> shrink -> published grid, for one fit date."""
    # Stored, as leaves, ancestors and parent rows each read the cells.
    cells = materialize(pt_cells(pt_resolved_locks(locks, history, funded, as_of, settings)))
    return pt_grid(pt_shrink(cells, settings), cells, as_of)


def pt_score(book: DataFrame, grid: DataFrame, settings: DeskSettings = DEFAULTS, *,
             keep: bool = False) -> DataFrame:
    """Pull-through per lock from a grid: leaf, else parent, else the default; funded carry 1.

    ``book`` needs status, channel, purpose, product, rate_itm_bucket and upb.  If it has a
    ``grid_as_of_date`` column, each row is matched to the grid of that date; otherwise
    ``grid`` must hold a single date.  Null key values match nothing.
    """
    g = grid.select("as_of_date", *LEAF_KEYS, "n_locks", "pt_forecast")
    dated = "grid_as_of_date" in book.columns
    gk = ["grid_as_of_date"] if dated else []
    leaf = g.where(F.col("rate_itm_bucket").isNotNull()).select(
        *([F.col("as_of_date").alias("grid_as_of_date")] if dated else []), *LEAF_KEYS,
        F.col("n_locks").alias("_leaf_n"), F.col("pt_forecast").cast("double").alias("_leaf_pt"))
    parent = g.where(F.col("rate_itm_bucket").isNull()).select(
        *([F.col("as_of_date").alias("grid_as_of_date")] if dated else []), *PARENT_KEYS,
        F.col("n_locks").alias("_par_n"), F.col("pt_forecast").cast("double").alias("_par_pt"))
    # The grid has a row per combination of a few codes, so the book need not be shuffled for it.
    j = book.join(small_side(leaf), gk + LEAF_KEYS, "left").join(small_side(parent), gk + PARENT_KEYS, "left")
    has_leaf = F.col("_leaf_pt").isNotNull()
    has_par = F.col("_par_pt").isNotNull()
    raw = F.when(has_leaf, F.col("_leaf_pt")).when(has_par, F.col("_par_pt")).otherwise(F.lit(settings.default_pt))
    clipped = F.least(F.lit(settings.pt_ceiling), F.greatest(F.lit(settings.pt_floor), raw))
    funded = F.col("status") == "funded"
    out = (j.withColumn("pt", F.when(funded, F.lit(1.0)).otherwise(clipped))
            .withColumn("pt_source", F.when(funded, "funded").when(has_leaf, "leaf").when(has_par, "parent")
                        .otherwise("default"))
            .withColumn("pt_n", F.when(funded, F.lit(0)).when(has_leaf, F.col("_leaf_n"))
                        .when(has_par, F.col("_par_n")).otherwise(F.lit(0)).cast("long"))
            .withColumn("pt_weighted_upb", F.col("upb").cast("double") * F.col("pt"))
            .drop("_leaf_n", "_leaf_pt", "_par_n", "_par_pt"))
    if keep:
        return out
    return out.select("lock_id", "status", "pt", "pt_source", "pt_n", "pt_weighted_upb")


def vintage_l2f(resolved: DataFrame) -> DataFrame:
    """Realized lock-to-fund by lock month, channel, product and purpose."""
    upb = F.col("original_upb")
    funded = F.col("funded_ind") == 1
    days = F.datediff(F.to_date("fund_ts"), F.to_date("lock_ts")).cast("double")
    margin = upb.cast("double") * (F.col("header_lock_net_price") - F.col("header_borrower_buy_price")).cast("double")
    g = (resolved.groupBy(F.trunc(F.to_date("lock_ts"), "month").alias("lock_month"), "channel", "product", "purpose")
                 .agg(F.count(F.lit(1)).alias("n_locks"), F.count(F.when(funded, 1)).alias("n_funded"),
                      F.sum(upb).cast("decimal(28,2)").alias("locked_upb"),
                      F.coalesce(F.sum(F.when(funded, upb)), F.lit(0)).cast("decimal(28,2)").alias("funded_upb"),
                      F.sum(margin).alias("_margin"), F.avg(F.when(funded, days)).alias("avg_days_to_fund")))
    pt_count = safe_div(F.col("n_funded"), F.col("n_locks"))
    return g.select("lock_month", "channel", "product", "purpose", "n_locks", "n_funded", "locked_upb", "funded_upb",
                    pt_count.alias("pt_count"), safe_div(F.col("funded_upb"), F.col("locked_upb")).alias("pt_vol"),
                    (F.lit(1.0) - pt_count).alias("fallout_rate"),
                    (F.lit(100.0) * safe_div(F.col("_margin"), F.col("locked_upb"))).alias("locked_margin_bps"),
                    "avg_days_to_fund")


def l2f_ex_save(resolved: DataFrame, enriched_events: DataFrame, as_of,
                settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Lock-to-fund per channel as funded, and with concession-saved fundings counted as fallout."""
    saves = (enriched_events.where((F.col("event_ts") < F.lit(day_end(as_of)))
                                   & (F.col("margin_give_pts") <= F.lit(settings.soft_fallout_give_pts)))
                            .select("lock_id").distinct().withColumn("_saved", F.lit(True)))
    j = resolved.join(saves, "lock_id", "left")
    funded = F.col("funded_ind") == 1
    g = j.groupBy("channel").agg(F.count(F.lit(1)).alias("n_resolved"), F.count(F.when(funded, 1)).alias("n_funded"),
                                 F.count(F.when(funded & F.col("_saved"), 1)).alias("n_saved"))
    return g.select("channel", "n_resolved", "n_funded", "n_saved",
                    safe_div(F.col("n_funded"), F.col("n_resolved")).alias("l2f_as_funded"),
                    safe_div(F.col("n_funded") - F.col("n_saved"), F.col("n_resolved")).alias("l2f_ex_save"))


def pt_calibration(outcomes: DataFrame, grid: DataFrame, beta: DataFrame,
                   settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Realized lock-to-fund per leaf key against an earlier grid's forecast for that key.

    ``outcomes`` are training rows of later locks; ``grid`` and ``beta`` were fitted earlier.
    """
    upb = F.col("original_upb")
    cells = (outcomes.groupBy(*LEAF_KEYS)
                     .agg(F.count(F.lit(1)).alias("n_locks"),
                          safe_div(F.sum(F.when(F.col("funded_ind") == 1, upb).otherwise(F.lit(0))), F.sum(upb)).alias("realized_pt_vol")))
    scored = pt_score(cells.withColumn("upb", F.lit(0)).withColumn("lock_id", F.lit(None).cast("string")),
                      grid, settings, keep=True)
    b = beta.select(F.col("channel").alias("_bch"), F.col("beta"))
    j = scored.join(b, F.col("channel").eqNullSafe(F.col("_bch")), "left")
    return j.select(*LEAF_KEYS, "n_locks", "realized_pt_vol", F.col("pt").alias("forecast_pt"),
                    F.col("pt_source").alias("forecast_source"), (F.col("realized_pt_vol") - F.col("pt")).alias("error"),
                    (F.col("beta").isNull() | (F.col("beta") >= 0)).alias("beta_not_negative"))


def pt_tape_check(tape: DataFrame, grid: DataFrame) -> DataFrame:
    """Tape locks whose stored PT differs from the grid's five-key leaf lookup (null-safe)."""
    leaf = grid.where(F.col("rate_itm_bucket").isNotNull()).select(
        *LEAF_KEYS, F.col("pt_forecast").cast("double").alias("lookup_pt"))
    j = tape.join(leaf, LEAF_KEYS, "left")
    return j.where(~F.col("stored_pt").eqNullSafe(F.col("lookup_pt"))).select("lock_id", "stored_pt", "lookup_pt")


def fit_grids(locks, history, funded, fit_dates: list, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Grids for several fit dates at once; ``as_of_date`` tells them apart."""
    res = pt_resolved_locks_multi(locks, history, funded, fit_dates, settings)
    cells = materialize(pt_cells(res, by=("fit_date",)))
    shrunk = pt_shrink(cells, settings, by=("fit_date",))
    return pt_grid(shrunk, cells, F.col("fit_date")).drop("fit_date")


def lock_outcomes(locks: DataFrame, history: DataFrame, funded: DataFrame, as_of) -> DataFrame:
    """(lock_id, outcome) at the end of ``as_of``: funded, fallout or unresolved."""
    a = as_date(as_of)
    cutoff = F.lit(day_end(a))
    fund = funded.where((F.col("fund_ts") < cutoff) & F.col("lock_id").isNotNull()).select("lock_id").distinct().withColumn("_f", F.lit(True))
    ended = (F.col("expire_ts") < cutoff) | ~F.col("status").isin(*OPEN_STATUSES)
    return lock_states(locks, history, Periods(a, a)).join(fund, "lock_id", "left").select(
        "lock_id", F.when(F.col("_f"), "funded").when(ended, "fallout").otherwise("unresolved").alias("outcome"))


def funding_forecast_backtest(books: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Forecast and real fundings per forecast date, channel and whether the lock had expired by then.

    ``books`` are the risk rows of the forecast dates, each scored with the grid of its date.  Locks without an
    outcome are counted, but stay out of all sums, so that a young forecast isn't judged on its early fallout.
    """
    j = books.where(F.col("status").isin(*OPEN_STATUSES)).join(outcomes, "lock_id", "left")
    known = F.coalesce(F.col("outcome") != "unresolved", F.lit(False))
    upb = F.col("upb").cast("double")
    total = lambda cond, v: F.coalesce(F.sum(F.when(cond, v)), F.lit(0.0))
    past = F.to_date("expire_ts") <= F.col("as_of_date")
    g = j.groupBy(F.col("as_of_date").alias("forecast_date"), "channel", past.alias("past_expiry")).agg(
        F.count(F.lit(1)).alias("n_locks"), F.count(F.when(~known, 1)).alias("n_unresolved"),
        total(known, upb).alias("resolved_upb"), total(known, upb * F.col("pt")).alias("forecast_upb"),
        total(F.col("outcome") == "funded", upb).alias("funded_upb"))
    return g.select("*", (F.col("forecast_upb") - F.col("funded_upb")).alias("error_usd"),
                    safe_div(F.col("forecast_upb"), F.col("resolved_upb")).alias("forecast_rate"),
                    safe_div(F.col("funded_upb"), F.col("resolved_upb")).alias("realized_rate"))
