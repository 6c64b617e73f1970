-- Share of monthly market value held at or above the 99/95/90/75% quantiles.
WITH sm AS (
    SELECT DISTINCT ON (permno, month) month, mktcap FROM stock_months
    WHERE permno IS NOT NULL AND month IS NOT NULL
), x AS (SELECT * FROM sm WHERE mktcap IS NOT NULL),
q AS (
    SELECT month, quantile_cont(mktcap, 0.99) AS q99, quantile_cont(mktcap, 0.95) AS q95,
           quantile_cont(mktcap, 0.90) AS q90, quantile_cont(mktcap, 0.75) AS q75
    FROM x GROUP BY month
)
SELECT month,
       sum(CASE WHEN mktcap >= q99 THEN mktcap END) / sum(mktcap) AS top01,
       sum(CASE WHEN mktcap >= q95 THEN mktcap END) / sum(mktcap) AS top05,
       sum(CASE WHEN mktcap >= q90 THEN mktcap END) / sum(mktcap) AS top10,
       sum(CASE WHEN mktcap >= q75 THEN mktcap END) / sum(mktcap) AS top25
FROM x JOIN q USING (month) GROUP BY month
