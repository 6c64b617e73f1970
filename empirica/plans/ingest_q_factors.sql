-- q factors by month, each column divided by 100; risk-free and market dropped.
SELECT DISTINCT ON (month) make_date(year, month, 1) AS month, r_me / 100 AS me,
       r_ia / 100 AS ia, r_roe / 100 AS roe, r_eg / 100 AS eg
FROM q_factor_file WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
