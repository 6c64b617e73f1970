-- Ten industry returns in fractions; the missing-value codes become null.
SELECT DISTINCT ON (month) * FROM (
    SELECT CAST(try_strptime(trim(period), '%Y%m') AS DATE) AS month,
        CASE WHEN nodur IN (-99.99, -999) THEN NULL ELSE nodur / 100 END AS nodur,
        CASE WHEN durbl IN (-99.99, -999) THEN NULL ELSE durbl / 100 END AS durbl,
        CASE WHEN manuf IN (-99.99, -999) THEN NULL ELSE manuf / 100 END AS manuf,
        CASE WHEN enrgy IN (-99.99, -999) THEN NULL ELSE enrgy / 100 END AS enrgy,
        CASE WHEN hitec IN (-99.99, -999) THEN NULL ELSE hitec / 100 END AS hitec,
        CASE WHEN telcm IN (-99.99, -999) THEN NULL ELSE telcm / 100 END AS telcm,
        CASE WHEN shops IN (-99.99, -999) THEN NULL ELSE shops / 100 END AS shops,
        CASE WHEN hlth IN (-99.99, -999) THEN NULL ELSE hlth / 100 END AS hlth,
        CASE WHEN utils IN (-99.99, -999) THEN NULL ELSE utils / 100 END AS utils,
        CASE WHEN other IN (-99.99, -999) THEN NULL ELSE other / 100 END AS other
    FROM industry_file WHERE regexp_full_match(trim(period), '[0-9]{6}'))
WHERE month IS NOT NULL
