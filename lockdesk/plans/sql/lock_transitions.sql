-- Each lock on a snapshot date paired with the previous snapshot date, in one of seven classes.
-- uses: _lock_book
WITH pr AS (
  SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS prev_date FROM (SELECT DISTINCT as_of_date FROM _lock_book)
), s AS (
  SELECT as_of_date, lock_id, loan_id, status, channel, CAST(upb AS DOUBLE) AS u,
         CASE WHEN status = 'funded' THEN 1.0 ELSE pt END AS p, CAST(p_now AS DOUBLE) AS x,
         CAST(borrower_buy_price AS DOUBLE) AS b, CAST(lock_net_price AS DOUBLE) AS l
  FROM _lock_book
), prev AS (
  SELECT pr.as_of_date, s.lock_id, s.loan_id, s.status, s.channel, s.u, s.p, s.x, s.b, s.l
  FROM s JOIN pr ON s.as_of_date = pr.prev_date
), j AS (
  SELECT coalesce(c.as_of_date, o.as_of_date) AS as_of_date, coalesce(c.lock_id, o.lock_id) AS lock_id,
         coalesce(o.loan_id, c.loan_id) AS loan_id, coalesce(c.channel, o.channel) AS channel,
         o.status AS s0, c.status AS s1, o.u AS u0, o.p AS p0, o.x AS x0, o.b AS b0, o.l AS l0,
         c.u AS u1, c.p AS p1, c.x AS x1, c.b AS b1, c.l AS l1
  FROM s c FULL OUTER JOIN prev o ON c.as_of_date = o.as_of_date AND c.lock_id = o.lock_id
), fund AS (SELECT loan_id, min(fund_ts) AS fund_ts FROM funded_loans GROUP BY loan_id)
SELECT j.as_of_date, pr.prev_date, j.lock_id, j.channel,
       CASE WHEN s0 IS NULL AND s1 = 'funded' THEN 'new_hfs'
            WHEN s0 IS NULL THEN 'new_lock'
            WHEN s1 IS NULL AND fund.fund_ts < CAST(j.as_of_date + 1 AS TIMESTAMPTZ) THEN 'funded_out'
            WHEN s1 IS NULL THEN 'fallout'
            WHEN s0 IN ('locked','approved','ctc','scheduled') AND s1 = 'funded' THEN 'funded_stay'
            WHEN s0 = 'funded' AND s1 = 'funded' THEN 'hfs_continuing'
            ELSE 'lock_continuing' END AS transition_class,
       u0, p0, x0, b0, l0, u0 * p0 * (x0 - b0) / 100 AS econ0, u1, p1, x1, b1, l1, u1 * p1 * (x1 - b1) / 100 AS econ1
FROM j JOIN pr ON pr.as_of_date = j.as_of_date LEFT JOIN fund ON fund.loan_id = j.loan_id
