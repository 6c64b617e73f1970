-- Thirteen monthly predictors; logs of non-positive values are null, and
-- rows with any null predictor are dropped.
WITH m AS (
    SELECT DISTINCT ON (yyyymm) *,
           CAST(replace(trim(index_level), ',', '') AS DOUBLE) AS lvl
    FROM macro_file
), p AS (
    SELECT make_date(CAST(yyyymm // 100 AS INT), CAST(yyyymm % 100 AS INT), 1) AS month,
        CASE WHEN d12 > 0 AND lvl > 0 THEN ln(d12) - ln(lvl) END AS dp,
        CASE WHEN d12 > 0 AND lag(d12) OVER (ORDER BY yyyymm) > 0
             THEN ln(d12) - ln(lag(d12) OVER (ORDER BY yyyymm)) END AS dy,
        CASE WHEN e12 > 0 AND lvl > 0 THEN ln(e12) - ln(lvl) END AS ep,
        CASE WHEN d12 > 0 AND e12 > 0 THEN ln(d12) - ln(e12) END AS de,
        svar, b_m AS bm, ntis, tbl, lty, ltr, lty - tbl AS tms, baa - aaa AS dfy, infl
    FROM m
)
SELECT * FROM p
WHERE dp IS NOT NULL AND dy IS NOT NULL AND ep IS NOT NULL AND de IS NOT NULL
  AND svar IS NOT NULL AND bm IS NOT NULL AND ntis IS NOT NULL AND tbl IS NOT NULL
  AND lty IS NOT NULL AND ltr IS NOT NULL AND tms IS NOT NULL AND dfy IS NOT NULL
  AND infl IS NOT NULL
