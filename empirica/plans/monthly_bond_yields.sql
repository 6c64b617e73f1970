-- Volume-weighted yield of each bond-month's last day with 5 or more trades.
WITH t AS (
    SELECT * FROM bond_trades
    WHERE cusip_id IS NOT NULL AND trd_exctn_dt IS NOT NULL AND rptd_pr IS NOT NULL
      AND entrd_vol_qt IS NOT NULL AND yld_pt IS NOT NULL
), d AS (
    SELECT cusip_id, trd_exctn_dt, sum(entrd_vol_qt * rptd_pr * yld_pt) AS wy,
           sum(entrd_vol_qt * rptd_pr) AS w, count(*) AS n
    FROM t GROUP BY ALL
)
SELECT cusip_id, CAST(date_trunc('month', trd_exctn_dt) AS DATE) AS month,
       arg_max(wy / w, trd_exctn_dt) AS avg_yield
FROM d WHERE n >= 5 AND w <> 0 GROUP BY 1, 2
