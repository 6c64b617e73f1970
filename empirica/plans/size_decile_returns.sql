-- Value-weighted size-decile returns on NYSE breakpoints (repeated edges dropped).
WITH sm AS (
    SELECT DISTINCT ON (permno, month) * FROM stock_months
    WHERE permno IS NOT NULL AND month IS NOT NULL
), r AS (
    SELECT month, ret_excess, mktcap_lag, upper(trim(exchange)) = 'NYSE' AS nyse
    FROM sm WHERE ret_excess IS NOT NULL AND mktcap_lag > 0
), e AS (
    SELECT month, list_sort(list_distinct(quantile_cont(mktcap_lag,
        [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]::DOUBLE[]) FILTER (WHERE nyse))) AS edges
    FROM r GROUP BY month
), p AS (
    SELECT r.*, 1 + len(list_filter(edges[2:len(edges) - 1], lambda x: x <= r.mktcap_lag)) AS portfolio
    FROM r JOIN e USING (month) WHERE edges IS NOT NULL
)
SELECT month, CAST(portfolio AS INT) AS portfolio,
       sum(mktcap_lag * ret_excess) / sum(mktcap_lag) AS ret, count(*) AS n_stocks
FROM p GROUP BY ALL
