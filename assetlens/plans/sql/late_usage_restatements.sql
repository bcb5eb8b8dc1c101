-- Pipeline days that received usage records ingested more than 3 days after the usage date.
SELECT usage_metadata.dlt_pipeline_id AS pipeline_id, usage_date,
       count(*)::BIGINT AS late_records, sum(usage_quantity)::DECIMAL(38,4) AS late_dbus,
       max(ingestion_date) AS last_ingestion_date, max(ingestion_date - usage_date)::INTEGER AS max_days_late
FROM billing_usage
WHERE ingestion_date - usage_date > 3
GROUP BY ALL HAVING sum(usage_quantity) > 0
