SELECT revision_id, timezone('UTC', ingested_at) AS ingested_utc, CAST(timezone('UTC', ingested_at) AS DATE) AS ingested_date
FROM price_revisions
