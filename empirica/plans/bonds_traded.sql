-- Distinct universe bonds traded per quarter, stacked with the outstanding counts.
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
), trades AS (
    SELECT * FROM bond_trades
    WHERE trd_exctn_dt BETWEEN DATE '2014-01-01' AND DATE '2016-11-30'
      AND cusip_id IN (SELECT complete_cusip FROM universe)
), q AS (
    SELECT CAST(d AS DATE) AS date, CAST(last_day(d + INTERVAL 2 MONTH) AS DATE) AS qe
    FROM (SELECT UNNEST(generate_series(DATE '2014-01-01', DATE '2016-11-30', INTERVAL 3 MONTH)) AS d)
    WHERE last_day(d + INTERVAL 2 MONTH) <= DATE '2016-11-30'
)
SELECT CAST(date_trunc('quarter', trd_exctn_dt) AS DATE) AS date, 'Traded' AS type,
       count(DISTINCT cusip_id) AS count
FROM trades GROUP BY 1
UNION ALL
SELECT q.date, 'Outstanding' AS type,
       (SELECT count(DISTINCT complete_cusip) FROM universe u
        WHERE u.offering_date <= q.qe AND q.qe <= u.maturity) AS count
FROM q
