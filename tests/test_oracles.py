"""Every query with reference SQL equals it on the small data set."""

import os

import pytest

from folioflow.operators import attribution as A
from folioflow.operators import contribution as C
from folioflow.operators import performance as Q
from folioflow.operators import positions as P
from folioflow.operators import prices as X
from folioflow.operators import ledger as L
from folioflow.operators import lots as LO
from folioflow.operators import risk as R
from folioflow.sources import price_history as PH
from folioflow.sources.tables import read_table
from tests.oracle import assert_same

CASES = {
    "position_intervals": (lambda t: P.position_intervals(t("ledger")), P.POSITION_INTERVALS_SQL,
                           ["acct_num", "ticker", "from_date"]),
    "daily_positions": (lambda t: P.daily_positions(t("ledger"), t("prices")), P.DAILY_POSITIONS_SQL,
                        ["acct_num", "ticker", "date"]),
    "trade_price_asof": (lambda t: X.trade_price_asof(t("ledger"), t("prices")), X.TRADE_PRICE_ASOF_SQL, ["id"]),
    "latest_price_per_ticker": (lambda t: X.latest_price_per_ticker(t("prices")), X.LATEST_PRICE_PER_TICKER_SQL,
                                ["ticker"]),
    "benchmark_daily_returns": (lambda t: X.benchmark_daily_returns(t("prices")), X.BENCHMARK_DAILY_RETURNS_SQL,
                                ["benchmark", "date"]),
    "price_gaps": (lambda t: X.price_gaps(t("prices")), X.PRICE_GAPS_SQL, ["ticker", "date"]),
    "unpriced_trades": (lambda t: X.unpriced_trades(t("ledger"), t("prices")), X.UNPRICED_TRADES_SQL, ["id"]),
    "current_positions": (lambda t: Q.current_positions(t("ledger"), t("prices")), Q.CURRENT_POSITIONS_SQL,
                          ["acct_num", "ticker"]),
    "holdings_as_of": (lambda t: Q.holdings_as_of(t("ledger"), t("prices")), Q.HOLDINGS_AS_OF_SQL,
                       ["acct_num", "ticker"]),
    "holdings_as_of_largest": (lambda t: Q.holdings_as_of_largest(t("ledger"), t("prices")),
                               Q.HOLDINGS_AS_OF_LARGEST_SQL, ["acct_num", "ticker"]),
    "realised_gains": (lambda t: LO.realised_gains(t("ledger")), LO.REALISED_GAINS_SQL, ["buy_id", "sell_id"]),
    "account_value_at_risk": (
        lambda t: R.account_value_at_risk(Q.current_positions(t("ledger"), t("prices")), t("prices")),
        R.ACCOUNT_VALUE_AT_RISK_SQL, ["acct_num"]),
    "daily_performance": (lambda t: Q.daily_performance(t("ledger"), t("prices")), Q.DAILY_PERFORMANCE_SQL,
                          ["acct_num", "date"]),
    "asset_performance": (lambda t: Q.asset_performance(t("ledger"), t("prices")), Q.ASSET_PERFORMANCE_SQL,
                          ["acct_num", "ticker"]),
    "monthly_performance": (lambda t: Q.monthly_performance(t("ledger"), t("prices")), Q.MONTHLY_PERFORMANCE_SQL,
                            ["acct_num", "month"]),
    "month_end_holdings": (lambda t: Q.month_end_holdings(t("ledger"), t("prices")), Q.MONTH_END_HOLDINGS_SQL,
                           ["acct_num", "month_end", "ticker"]),
    "contribution_fixed_date": (lambda t: Q.contribution_fixed_date(t("ledger"), t("prices")),
                                Q.CONTRIBUTION_FIXED_DATE_SQL, ["acct_num", "ticker"]),
    "contribution_fixed_date_priced": (lambda t: Q.contribution_fixed_date_priced(t("ledger"), t("prices")),
                                       Q.CONTRIBUTION_FIXED_DATE_PRICED_SQL, ["acct_num", "ticker"]),
    "sum_distinct_market_value": (lambda t: Q.sum_distinct_market_value(P.daily_positions(t("ledger"), t("prices"))),
                                  Q.SUM_DISTINCT_MARKET_VALUE_SQL, ["acct_num", "date"]),
    "daily_cash_balance": (lambda t: Q.daily_cash_balance(t("ledger")), Q.DAILY_CASH_BALANCE_SQL,
                           ["acct_num", "date"]),
    "dividend_income_by_month": (lambda t: Q.dividend_income_by_month(t("ledger")), Q.DIVIDEND_INCOME_BY_MONTH_SQL,
                                 ["acct_num", "month", "ticker"]),
    "return_contribution": (lambda t: C.return_contribution(t("ledger"), t("prices")), C.RETURN_CONTRIBUTION_SQL,
                            ["acct_num", "ticker"]),
    "dividend_adjusted_return": (lambda t: C.dividend_adjusted_return(t("ledger"), t("prices")),
                                 C.DIVIDEND_ADJUSTED_RETURN_SQL, ["acct_num", "ticker", "date"]),
    "position_cashflows": (lambda t: C.position_cashflows(t("ledger"), t("prices")), C.POSITION_CASHFLOWS_SQL,
                           ["acct_num", "ticker", "date"]),
    "security_attribution": (lambda t: A.security_attribution(t("ledger"), t("prices")), A.SECURITY_ATTRIBUTION_SQL,
                             ["acct_num", "ticker"]),
    "timeseries_attribution": (lambda t: A.timeseries_attribution(t("ledger"), t("prices")),
                               A.TIMESERIES_ATTRIBUTION_SQL, ["acct_num", "date"]),
    "sector_attribution": (lambda t: A.sector_attribution(t("ledger"), t("prices"), t("sector_map"),
                                                          t("sector_weights")),
                           A.SECTOR_ATTRIBUTION_SQL, ["acct_num", "sector"]),
    "linked_sector_effects": (lambda t: A.linked_sector_effects(t("ledger"), t("prices"), t("sector_map"),
                                                                t("sector_weights")),
                              A.LINKED_SECTOR_EFFECTS_SQL, ["acct_num", "sector"]),
    "holding_risk_contribution": (
        lambda t: R.holding_risk_contribution(Q.current_positions(t("ledger"), t("prices")), t("prices")),
        R.HOLDING_RISK_CONTRIBUTION_SQL, ["acct_num", "ticker"]),
    "holdings_analysis": (lambda t: Q.holdings_analysis(t("ledger"), t("prices")), Q.HOLDINGS_ANALYSIS_SQL,
                          ["acct_num", "ticker"]),
    "ledger_quality_report": (lambda t: L.ledger_quality_report(t("ledger"), X.unpriced_trades(t("ledger"), t("prices"))),
                              L.LEDGER_QUALITY_REPORT_SQL, ["acct_num"]),
    "transaction_by_id": (lambda t: L.transaction_by_id(t("ledger"), t("ledger_changes")), L.TRANSACTION_BY_ID_SQL,
                          ["requested_id"]),
    "load_price_history": (lambda t: PH.load_price_history(t("price_history")), PH.LOAD_PRICE_HISTORY_SQL,
                           ["ticker", "date"]),
    "classify_sector": (lambda t: A.classify_sector(t("ledger"), t("sector_map")), A.CLASSIFY_SECTOR_SQL, ["ticker"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small, name):
    build, sql, key = CASES[name]
    n = assert_same(build(lambda t: read_table(spark, small, t)), sql, small, key)
    assert n >= 0


# queries whose reference SQL stays quick on the larger table copy with nulls,
# repeated rows and repeated keys
ODD = ["position_intervals", "account_value_at_risk", "holding_risk_contribution", "trade_price_asof", "latest_price_per_ticker", "benchmark_daily_returns", "price_gaps",
       "unpriced_trades", "current_positions", "holdings_as_of", "asset_performance", "contribution_fixed_date",
       "contribution_fixed_date_priced", "daily_cash_balance", "dividend_income_by_month", "classify_sector",
       "ledger_quality_report", "transaction_by_id", "load_price_history", "month_end_holdings"]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    build, sql, key = CASES[name]
    assert_same(build(lambda t: read_table(spark, odd, t)), sql, odd, key)
