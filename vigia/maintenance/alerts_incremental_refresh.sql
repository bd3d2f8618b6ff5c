WITH merged AS ${transactions_merge_changes}
SELECT * FROM (WITH transacciones AS (FROM merged) FROM ${fraud_alerts})
