-- Rolling 60-trading-day beta (at least 50 observations) on the factor
-- calendar, kept at each stock's last observed day of the month.
WITH sd AS (
    SELECT DISTINCT ON (permno, date) permno, date, ret_excess
    FROM stock_days WHERE permno IS NOT NULL AND date IS NOT NULL
), fd AS (
    SELECT DISTINCT ON (date) date, mkt_excess FROM (
        SELECT CAST(try_strptime(trim(period), '%Y%m%d') AS DATE) AS date, mkt_rf / 100 AS mkt_excess
        FROM factor_file_daily WHERE regexp_full_match(trim(period), '[0-9]{8}'))
    WHERE date IS NOT NULL
), cal AS (
    SELECT date, mkt_excess, row_number() OVER (ORDER BY date) AS pos FROM fd
), obs AS (
    SELECT permno, date, pos, ret_excess AS y, mkt_excess AS x
    FROM sd JOIN cal USING (date) WHERE ret_excess IS NOT NULL AND mkt_excess IS NOT NULL
), good AS (
    SELECT * FROM obs WHERE permno IN (SELECT permno FROM obs GROUP BY permno HAVING count(*) >= 62)
), est AS (
    SELECT permno, date, pos, min(pos) OVER (PARTITION BY permno) AS first_pos,
           regr_slope(y, x) OVER w AS beta, regr_count(y, x) OVER w AS n,
           max(date) OVER (PARTITION BY permno, date_trunc('month', date)) AS last_date
    FROM good
    WINDOW w AS (PARTITION BY permno ORDER BY pos RANGE BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT permno, CAST(date_trunc('month', date) AS DATE) AS month, beta AS beta_daily
FROM est WHERE date = last_date AND pos - first_pos >= 59 AND n >= 50 AND beta IS NOT NULL
