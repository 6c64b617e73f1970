-- One validated row per stock-month with normalised exchange and industry.
SELECT DISTINCT ON (permno, month) permno, gvkey, month, ret_excess, mktcap, mktcap_lag,
    CASE WHEN exchange IS NULL THEN NULL
         WHEN upper(trim(exchange)) IN ('NYSE', 'AMEX', 'NASDAQ') THEN upper(trim(exchange))
         ELSE 'OTHER' END AS exchange,
    trim(industry) AS industry
FROM stock_months
WHERE permno IS NOT NULL AND month IS NOT NULL AND day(month) = 1
  AND (mktcap IS NULL OR mktcap >= 0) AND (mktcap_lag IS NULL OR mktcap_lag >= 0)
