WITH k AS (
    SELECT _ts, corp_code, receipt_no, fiscal_year, report_code, consolidation, statement, account_id, account_name, account_detail
    FROM filings
    WHERE _ts IS NOT NULL AND corp_code IS NOT NULL AND receipt_no IS NOT NULL AND fiscal_year IS NOT NULL
      AND report_code IS NOT NULL AND consolidation IS NOT NULL AND statement IS NOT NULL AND account_id IS NOT NULL
      AND account_name IS NOT NULL AND account_detail IS NOT NULL
    GROUP BY ALL HAVING count(sort_order) >= 2)
SELECT f.* FROM filings f SEMI JOIN k USING (_ts, corp_code, receipt_no, fiscal_year, report_code, consolidation,
                                             statement, account_id, account_name, account_detail)
