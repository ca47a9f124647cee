-- Daily attribution with that day's macro rates.
-- uses: attribution_daily, macro_desk_daily
SELECT a.as_of_date, a.d_econ, a.pnl_market, a.hedge_pnl_usd, a.net_desk_pnl_usd, m.dgs10, m.sofr, m.pmms_30, m.pmms30_minus_dgs10
FROM attribution_daily a LEFT JOIN macro_desk_daily m ON m.calendar_date = a.as_of_date
