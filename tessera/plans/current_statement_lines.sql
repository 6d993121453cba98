WITH newest AS (
  SELECT corp_code, fiscal_year, report_code, max(receipt_no) AS receipt_no
  FROM filings GROUP BY ALL)
SELECT corp_code, fiscal_year, report_code, receipt_no, consolidation, statement, account_id,
       regexp_replace(nfc_normalize(account_name), '^[\s\x{3000}\x{A0}]+|[\s\x{3000}\x{A0}]+$', '', 'g') AS account_name,
       account_detail, min(sort_order) AS sort_order,
       CASE WHEN regexp_full_match(current_amount, '-?[0-9]+') THEN try_cast(current_amount AS bigint) END AS current_amount,
       CASE WHEN regexp_full_match(prior_amount, '-?[0-9]+') THEN try_cast(prior_amount AS bigint) END AS prior_amount,
       currency
FROM filings JOIN newest USING (corp_code, fiscal_year, report_code, receipt_no)
GROUP BY ALL
