-- Daily factor file in fractions, one row per valid trading date.
SELECT DISTINCT ON (date) * FROM (
    SELECT CAST(try_strptime(trim(period), '%Y%m%d') AS DATE) AS date, mkt_rf / 100 AS mkt_excess,
           smb / 100 AS smb, hml / 100 AS hml, rf / 100 AS rf
    FROM factor_file_daily WHERE regexp_full_match(trim(period), '[0-9]{8}'))
WHERE date IS NOT NULL
