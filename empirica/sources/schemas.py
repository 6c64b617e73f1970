"""Declared schemas of the raw input tables.

Jobs read every source with its schema instead of inferring one, so a file
with a drifted column type fails at the scan instead of deep inside a job.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


D, S, L, I, DT = DoubleType(), StringType(), LongType(), IntegerType(), DateType()

STOCK_MONTHS = _schema(("permno", L), ("gvkey", S), ("month", DT), ("ret_excess", D),
                       ("mktcap", D), ("mktcap_lag", D), ("exchange", S), ("industry", S))

STOCK_DAYS = _schema(("permno", L), ("date", DT), ("ret_excess", D))

ACCOUNTS = _schema(("gvkey", S), ("datadate", DT), ("be", D), ("op", D), ("inv", D),
                   ("at", D), ("capx", D), ("oancf", D))

# Screen flags of a bond issue, in the order the issue table stores them.
BOND_FLAG_COLUMNS = [
    "security_level", "foreign_currency", "coupon_change_indicator", "rule_144a",
    "defaulted", "convertible", "perpetual", "slob", "asset_backed", "defeased",
    "yankee", "canadian", "private_placement", "putable", "unit_deal",
    "exchangeable", "preferred_security", "security_pledge", "defeased_date",
    "pay_in_kind_exp_date", "fix_frequency", "filing_date", "settlement",
    "exchange", "pay_in_kind", "bond_type", "coupon_type",
]
_BOND_DATE_FLAGS = {"defeased_date", "pay_in_kind_exp_date", "filing_date"}

BOND_ISSUES = _schema(
    ("complete_cusip", S), ("issue_id", L), ("issuer_id", L), ("maturity", DT),
    ("offering_date", DT), ("dated_date", DT), ("last_interest_date", DT),
    ("interest_frequency", I), ("coupon", D), ("offering_amt", D),
    *[(c, DT if c in _BOND_DATE_FLAGS else S) for c in BOND_FLAG_COLUMNS])

BOND_ISSUERS = _schema(("issuer_id", L), ("sic_code", S), ("country_domicile", S))

BOND_TRADES = _schema(("cusip_id", S), ("trd_exctn_dt", DT), ("trd_rpt_dt", DT),
                      ("rptd_pr", D), ("entrd_vol_qt", D), ("yld_pt", D))

BOND_TRADE_REPORTS = _schema(("msg_id", L), ("orig_msg_id", L), ("trc_st", S), *[
    (f.name, f.dataType) for f in BOND_TRADES.fields])

OPTION_QUOTES = _schema(("quote_id", L), ("s", D), ("k", D), ("r", D), ("t", D),
                        ("sigma", D), ("observed_price", D))

FACTOR_FILE_MONTHLY = _schema(("period", S), ("mkt_rf", D), ("smb", D), ("hml", D),
                              ("rmw", D), ("cma", D), ("rf", D))

FACTOR_FILE_DAILY = _schema(("period", S), ("mkt_rf", D), ("smb", D), ("hml", D), ("rf", D))

Q_FACTOR_FILE = _schema(("year", I), ("month", I), ("r_f", D), ("r_mkt", D), ("r_me", D),
                        ("r_ia", D), ("r_roe", D), ("r_eg", D))

MACRO_FILE = _schema(("yyyymm", I), ("index_level", S), ("d12", D), ("e12", D), ("b_m", D),
                     ("tbl", D), ("aaa", D), ("baa", D), ("lty", D), ("ntis", D),
                     ("infl", D), ("ltr", D), ("svar", D))

# Ten industry portfolios of the industry return file, in file order.
INDUSTRIES = ["nodur", "durbl", "manuf", "enrgy", "hitec", "telcm", "shops", "hlth",
              "utils", "other"]
INDUSTRY_FILE = _schema(("period", S), *[(c, D) for c in INDUSTRIES])

SOURCES = {
    "stock_months": STOCK_MONTHS,
    "stock_days": STOCK_DAYS,
    "accounts": ACCOUNTS,
    "bond_issues": BOND_ISSUES,
    "bond_issuers": BOND_ISSUERS,
    "bond_trades": BOND_TRADES,
    "bond_trade_reports": BOND_TRADE_REPORTS,
    "option_quotes": OPTION_QUOTES,
    "factor_file_monthly": FACTOR_FILE_MONTHLY,
    "factor_file_daily": FACTOR_FILE_DAILY,
    "q_factor_file": Q_FACTOR_FILE,
    "macro_file": MACRO_FILE,
    "industry_file": INDUSTRY_FILE,
}
