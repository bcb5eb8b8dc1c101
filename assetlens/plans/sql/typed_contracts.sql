-- Contracts with ISO text dates typed and status derived as of 2026-02-17.
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS start_day,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS end_day
  FROM manufacturer_contracts
)
SELECT contract_id, manufacturer, contract_type, start_day AS start_date, end_day AS end_date,
       annual_value_usd, sla_response_hours,
       CASE WHEN end_day < DATE '2026-02-17' THEN 'Expired'
            WHEN end_day - DATE '2026-02-17' < 90 THEN 'Expiring Soon'
            ELSE 'Active' END AS contract_status,
       primary_contact, contact_email
FROM typed
