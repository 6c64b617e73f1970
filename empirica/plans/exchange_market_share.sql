-- Monthly share of total market value per normalised exchange.
WITH sm AS (
    SELECT DISTINCT ON (permno, month) * FROM stock_months
    WHERE permno IS NOT NULL AND month IS NOT NULL
), x AS (
    SELECT month, CASE WHEN upper(trim(exchange)) IN ('NYSE', 'AMEX', 'NASDAQ')
                       THEN upper(trim(exchange)) ELSE 'OTHER' END AS exchange, mktcap
    FROM sm WHERE mktcap IS NOT NULL
), g AS (SELECT month, exchange, sum(mktcap) AS v FROM x GROUP BY ALL)
SELECT month, exchange, v / sum(v) OVER (PARTITION BY month) AS share FROM g
