-- Distribution of excess returns and market values over distinct stock-months.
WITH sm AS (
    SELECT DISTINCT ON (permno, month) * FROM stock_months
    WHERE permno IS NOT NULL AND month IS NOT NULL
), long AS (
    SELECT 'ret_excess' AS measure, ret_excess AS v FROM sm
    UNION ALL SELECT 'mktcap', mktcap FROM sm
)
SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
       quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.95) AS p95, max(v) AS max
FROM long GROUP BY measure
