-- Monthly factor file in fractions, one row per valid month.
SELECT DISTINCT ON (month) * FROM (
    SELECT CAST(try_strptime(trim(period), '%Y%m') AS DATE) AS month, mkt_rf / 100 AS mkt_excess,
           smb / 100 AS smb, hml / 100 AS hml, rmw / 100 AS rmw, cma / 100 AS cma, rf / 100 AS rf
    FROM factor_file_monthly WHERE regexp_full_match(trim(period), '[0-9]{6}'))
WHERE month IS NOT NULL
