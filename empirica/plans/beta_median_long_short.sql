-- Value-weighted returns above and below the monthly median lagged beta.
WITH betas AS (
WITH sm AS (
    SELECT DISTINCT ON (permno, month) permno, month, ret_excess
    FROM stock_months WHERE permno IS NOT NULL AND month IS NOT NULL
), ff AS (
    SELECT DISTINCT ON (month) month, mkt_excess FROM (
        SELECT CAST(try_strptime(trim(period), '%Y%m') AS DATE) AS month, mkt_rf / 100 AS mkt_excess
        FROM factor_file_monthly WHERE regexp_full_match(trim(period), '[0-9]{6}'))
    WHERE month IS NOT NULL
), obs AS (
    SELECT permno, year(month) * 12 + month(month) - 1 AS mi, ret_excess AS y, mkt_excess AS x
    FROM sm JOIN ff USING (month)
    WHERE ret_excess IS NOT NULL AND mkt_excess IS NOT NULL
), spans AS (
    SELECT permno, min(mi) AS lo, max(mi) AS hi FROM obs GROUP BY permno HAVING count(*) >= 62
), grid AS (
    SELECT permno, lo, UNNEST(generate_series(lo, hi)) AS mi FROM spans
), est AS (
    SELECT g.permno, g.mi, g.lo, regr_slope(o.y, o.x) AS beta, count(o.y) AS n
    FROM grid g JOIN obs o ON o.permno = g.permno AND o.mi BETWEEN g.mi - 59 AND g.mi
    GROUP BY g.permno, g.mi, g.lo
)
SELECT permno, make_date(CAST(mi // 12 AS INT), CAST(mi % 12 + 1 AS INT), 1) AS month,
       beta AS beta_monthly
FROM est WHERE mi - lo >= 59 AND n >= 48 AND beta IS NOT NULL
), sm AS (
    SELECT DISTINCT ON (permno, month) * FROM stock_months
    WHERE permno IS NOT NULL AND month IS NOT NULL
), panel AS (
    SELECT s.month, s.ret_excess, s.mktcap_lag, b.beta_monthly AS beta
    FROM sm s JOIN betas b ON b.permno = s.permno AND s.month = b.month + INTERVAL 1 MONTH
    WHERE s.ret_excess IS NOT NULL AND s.mktcap_lag > 0
), med AS (SELECT month, quantile_cont(beta, 0.5) AS m FROM panel GROUP BY month),
sides AS (
    SELECT p.month, CASE WHEN beta <= m THEN 'low' ELSE 'high' END AS side,
           sum(mktcap_lag * ret_excess) / sum(mktcap_lag) AS r
    FROM panel p JOIN med USING (month) GROUP BY ALL
)
SELECT month, max(r) FILTER (WHERE side = 'low') AS low, max(r) FILTER (WHERE side = 'high') AS high,
       max(r) FILTER (WHERE side = 'high') - max(r) FILTER (WHERE side = 'low') AS long_short
FROM sides GROUP BY month HAVING count(*) FILTER (WHERE side = 'low') > 0
   AND count(*) FILTER (WHERE side = 'high') > 0
