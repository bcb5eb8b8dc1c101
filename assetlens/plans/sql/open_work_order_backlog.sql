-- Open and in-progress orders per facility of the asset's latest inventory row, and priority, aged as of 2026-02-17.
WITH latest AS (
  SELECT asset_id, facility_id FROM equipment_inventory
  QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY exported_at DESC) = 1
), sites AS (
  SELECT l.asset_id, f.facility_name FROM latest l JOIN facilities f ON l.facility_id = f.facility_id
), aged AS (
  SELECT s.facility_name, w.priority, w.created_at,
         DATE '2026-02-17' - CAST(w.created_at AS DATE) AS age
  FROM (SELECT DISTINCT work_order_id, asset_id, priority, created_at, status FROM work_orders) w LEFT JOIN sites s ON w.asset_id = s.asset_id
  WHERE w.status IN ('Open', 'In Progress')
)
SELECT facility_name, priority, count(*)::BIGINT AS open_orders, min(created_at) AS oldest_created_at,
       (sign(sum(age)) * ((2 * abs(sum(age)) * 10 + count(age)) // (2 * count(age))) / 10.0)::DOUBLE AS avg_age_days
FROM aged GROUP BY facility_name, priority
