"""Current financial statements from the filed report lines."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT = ["corp_code", "fiscal_year", "report_code"]
AMOUNTS = ["current_amount", "prior_amount"]
ANNUAL_REPORT = "11011"
#: Amounts of a company's year: statement and standard account.
YEARLY_AMOUNTS = {
    "assets": ("재무상태표", "ifrs-full_Assets"),
    "liabilities": ("재무상태표", "ifrs-full_Liabilities"),
    "equity": ("재무상태표", "ifrs-full_Equity"),
    "revenue": ("손익계산서", "ifrs-full_Revenue"),
    "operating_income": ("손익계산서", "dart_OperatingIncomeLoss"),
    "net_income": ("손익계산서", "ifrs-full_ProfitLoss"),
}


def composed(text: Column) -> Column:
    """Text in composed Unicode form without white space at its ends."""

    @F.pandas_udf("string")
    def compose(names: pd.Series) -> pd.Series:
        return names.map(lambda name: unicodedata.normalize("NFC", name).strip(), na_action="ignore")

    return compose(text)


def amount(text: Column) -> Column:
    """An optional minus and digits as a number; null for other text and numbers beyond 64 bits."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def current_statement_lines(filings: DataFrame) -> DataFrame:
    """The lines of each report's newest filing, each once.

    An amended report replaces the earlier one as a whole. The newest filing
    has the greatest receipt number; it is found by an aggregate that needs
    three columns and is combined before the shuffle, so a company with very
    many lines costs a row per report and task. Lines that differ in
    ``sort_order`` only are one line with the smallest.
    """
    newest = filings.groupBy(*REPORT).agg(F.max("receipt_no").alias("receipt_no"))
    lines = filings.join(newest, [*REPORT, "receipt_no"], "left_semi").select(
        *REPORT, "receipt_no", "consolidation", "statement", "account_id", composed(F.col("account_name")).alias("account_name"),
        "account_detail", "sort_order", *(amount(F.col(c)).alias(c) for c in AMOUNTS), "currency")
    return lines.groupBy(*(c for c in lines.columns if c != "sort_order")).agg(F.min("sort_order").alias("sort_order")).select(lines.columns)


def company_fundamentals(lines: DataFrame) -> DataFrame:
    """A company's size, debt, profitability and growth per year, from its current annual statements.

    ``lines`` are :func:`current_statement_lines`. Of several amounts of an
    account the one with the smallest sort order counts, then the smallest.
    """
    key = ["corp_code", "fiscal_year", "consolidation", "currency"]
    order = F.struct(F.col("sort_order").isNull(), "sort_order", "current_amount")

    def amount_of(statement: str, account: str) -> Column:
        wanted = (F.col("statement") == statement) & (F.col("account_id") == account) & F.col("current_amount").isNotNull()
        return F.min_by("current_amount", F.when(wanted, order))

    years = lines.where((F.col("report_code") == ANNUAL_REPORT) & (F.col("account_detail") == "-")).groupBy(*key).agg(
        *(amount_of(*place).alias(name) for name, place in YEARLY_AMOUNTS.items()))
    before = years.select("corp_code", "consolidation", "currency", (F.col("fiscal_year").try_cast("int") + 1).cast("string").alias("fiscal_year"),
                          F.col("revenue").alias("revenue_before"))

    def percent(a: str, b: str) -> Column:
        return F.try_divide(F.lit(100.0) * F.col(a), F.col(b).cast("double"))

    return years.join(before, key, "left").select(
        *key, *YEARLY_AMOUNTS,
        percent("liabilities", "equity").alias("debt_ratio"), percent("net_income", "equity").alias("return_on_equity"),
        percent("net_income", "revenue").alias("net_margin"), percent("revenue", "revenue_before").alias("revenue_vs_prior"))
