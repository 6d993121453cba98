WITH newest AS (
  SELECT corp_code, fiscal_year, report_code, max(receipt_no) AS receipt_no
  FROM filings GROUP BY ALL),
lines AS (
  SELECT corp_code, fiscal_year, consolidation, currency, statement, account_id, sort_order,
         CASE WHEN regexp_full_match(current_amount, '-?[0-9]+') THEN try_cast(current_amount AS bigint) END AS amount
  FROM filings JOIN newest USING (corp_code, fiscal_year, report_code, receipt_no)
  WHERE report_code = '11011' AND account_detail = '-'),
years AS (
  SELECT corp_code, fiscal_year, consolidation, currency,
         first(amount ORDER BY sort_order NULLS LAST, amount) FILTER (amount IS NOT NULL AND statement = '재무상태표' AND account_id = 'ifrs-full_Assets') AS assets,
         first(amount ORDER BY sort_order NULLS LAST, amount) FILTER (amount IS NOT NULL AND statement = '재무상태표' AND account_id = 'ifrs-full_Liabilities') AS liabilities,
         first(amount ORDER BY sort_order NULLS LAST, amount) FILTER (amount IS NOT NULL AND statement = '재무상태표' AND account_id = 'ifrs-full_Equity') AS equity,
         first(amount ORDER BY sort_order NULLS LAST, amount) FILTER (amount IS NOT NULL AND statement = '손익계산서' AND account_id = 'ifrs-full_Revenue') AS revenue,
         first(amount ORDER BY sort_order NULLS LAST, amount) FILTER (amount IS NOT NULL AND statement = '손익계산서' AND account_id = 'dart_OperatingIncomeLoss') AS operating_income,
         first(amount ORDER BY sort_order NULLS LAST, amount) FILTER (amount IS NOT NULL AND statement = '손익계산서' AND account_id = 'ifrs-full_ProfitLoss') AS net_income
  FROM lines GROUP BY ALL)
SELECT y.*,
       100.0 * y.liabilities / nullif(y.equity, 0)::double AS debt_ratio,
       100.0 * y.net_income / nullif(y.equity, 0)::double AS return_on_equity,
       100.0 * y.net_income / nullif(y.revenue, 0)::double AS net_margin,
       100.0 * y.revenue / nullif(b.revenue, 0)::double AS revenue_vs_prior
FROM years y LEFT JOIN years b
  ON b.corp_code = y.corp_code AND b.consolidation = y.consolidation AND b.currency = y.currency
 AND try_cast(b.fiscal_year AS int) + 1 = try_cast(y.fiscal_year AS int)
