-- Asset-master changes between the state before 2026-02-18 and the latest state, per asset.
WITH old AS (
  SELECT * FROM equipment_inventory WHERE exported_at < TIMESTAMPTZ '2026-02-18 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY exported_at DESC) = 1
), new AS (
  SELECT * FROM equipment_inventory
  QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY exported_at DESC) = 1
)
SELECT coalesce(n.asset_id, o.asset_id) AS asset_id,
       CASE WHEN o.asset_id IS NULL THEN 'insert' WHEN n.asset_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       n.operational_status, n.next_inspection_due, n.exported_at
FROM new n FULL JOIN old o ON n.asset_id = o.asset_id
WHERE o.asset_id IS NULL OR n.asset_id IS NULL
   OR (n.model_number, n.equipment_type, n.equipment_type_code, n.manufacturer, n.facility_id, n.serial_number,
       n.purchase_date, n.purchase_price_usd, n.warranty_expiration, n.operational_status, n.voltage_rating,
       n.ip_rating, n.last_inspection_date, n.next_inspection_due, n.install_location)
      IS DISTINCT FROM
      (o.model_number, o.equipment_type, o.equipment_type_code, o.manufacturer, o.facility_id, o.serial_number,
       o.purchase_date, o.purchase_price_usd, o.warranty_expiration, o.operational_status, o.voltage_rating,
       o.ip_rating, o.last_inspection_date, o.next_inspection_due, o.install_location)
