-- Trading of each universe bond per month of its life, over the trading days between the first and last trade.
WITH universe AS (
  SELECT DISTINCT i.complete_cusip, i.maturity, i.offering_date, i.offering_amt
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
    AND i.offering_date IS NOT NULL AND i.maturity IS NOT NULL
), days AS (
  SELECT DISTINCT strptime(period, '%Y%m%d')::DATE AS date FROM factor_file_daily
  WHERE strptime(period, '%Y%m%d')::DATE BETWEEN (SELECT min(trd_exctn_dt) FROM bond_trades)
                                             AND (SELECT max(trd_exctn_dt) FROM bond_trades)
), daily AS (
  SELECT cusip_id, trd_exctn_dt AS date, sum(entrd_vol_qt) AS volume FROM bond_trades GROUP BY ALL
)
SELECT complete_cusip AS cusip_id, date_trunc('month', d.date)::DATE AS month, count(*) AS days_alive,
       count(t.date) AS days_traded, 1 - count(t.date) / count(*) AS zero_share,
       coalesce(sum(t.volume), 0) AS volume,
       CASE WHEN any_value(offering_amt) > 0 THEN coalesce(sum(t.volume), 0) / (1000 * any_value(offering_amt)) END AS turnover
FROM universe JOIN days d ON d.date BETWEEN offering_date AND maturity
LEFT JOIN daily t ON t.cusip_id = complete_cusip AND t.date = d.date
GROUP BY complete_cusip, date_trunc('month', d.date)
