-- Price index divided by its level in the latest month that has one.
WITH l AS (
    SELECT DISTINCT ON (yyyymm)
        make_date(CAST(yyyymm // 100 AS INT), CAST(yyyymm % 100 AS INT), 1) AS month,
        TRY_CAST(replace(trim(index_level), ',', '') AS DOUBLE) AS level
    FROM macro_file
)
SELECT month, level / (SELECT arg_max(level, month) FROM l WHERE level IS NOT NULL) AS value
FROM l WHERE level IS NOT NULL
