-- Every calendar month between a stock's first and last row.
WITH sm AS (
    SELECT DISTINCT ON (permno, month) permno, month, ret_excess, mktcap FROM stock_months
    WHERE permno IS NOT NULL AND month IS NOT NULL
), spans AS (SELECT permno, min(month) AS lo, max(month) AS hi FROM sm GROUP BY permno),
grid AS (
    SELECT permno, CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
)
SELECT g.permno, g.month, s.ret_excess, s.mktcap, s.permno IS NOT NULL AS observed
FROM grid g LEFT JOIN sm s USING (permno, month)
