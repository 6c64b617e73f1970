-- Distribution of original maturity (years), coupon and offering amount / 1000.
WITH universe AS (
SELECT i.complete_cusip, i.issue_id, i.issuer_id, i.maturity, i.offering_date, i.dated_date,
       i.last_interest_date, i.interest_frequency, i.coupon, i.offering_amt, u.sic_code
FROM bond_issues i JOIN bond_issuers u ON i.issuer_id = u.issuer_id
WHERE i.security_level = 'SEN'
  AND i.foreign_currency = 'N' AND i.coupon_change_indicator = 'N' AND i.rule_144a = 'N'
  AND i.defaulted = 'N' AND i.convertible = 'N' AND i.perpetual = 'N'
  AND coalesce(i.slob = 'N', TRUE) AND coalesce(i.asset_backed = 'N', TRUE)
  AND coalesce(i.defeased = 'N', TRUE) AND coalesce(i.yankee = 'N', TRUE)
  AND coalesce(i.canadian = 'N', TRUE) AND coalesce(i.private_placement = 'N', TRUE)
  AND coalesce(i.putable = 'N', TRUE) AND coalesce(i.unit_deal = 'N', TRUE)
  AND coalesce(i.exchangeable = 'N', TRUE) AND coalesce(i.preferred_security = 'N', TRUE)
  AND i.security_pledge IS NULL AND i.defeased_date IS NULL AND i.pay_in_kind_exp_date IS NULL
  AND i.fix_frequency IS NULL AND i.filing_date IS NULL AND i.settlement IS NULL
  AND i.exchange IS NULL AND coalesce(i.pay_in_kind <> 'Y', TRUE)
  AND i.bond_type IN ('CDEB', 'CMTN', 'CMTZ', 'CZ', 'USBN') AND i.coupon_type IN ('F', 'Z')
  AND i.interest_frequency IN (0, 1, 2, 4, 12)
  AND u.country_domicile = 'USA'
), long AS (
    SELECT 'maturity' AS measure, datediff('day', offering_date, maturity) / 365 AS v FROM universe
    UNION ALL SELECT 'coupon', coupon FROM universe
    UNION ALL SELECT 'offering_amt', offering_amt / 1000 FROM universe
)
SELECT measure, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
       quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.95) AS p95, max(v) AS max
FROM long GROUP BY measure
