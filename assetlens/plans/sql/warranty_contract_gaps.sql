-- needs: typed_contracts
-- Assets with an expired or soon-expiring warranty (as of 2026-02-17) and no live contract for their manufacturer.
WITH cover AS (
  SELECT manufacturer, count(*) FILTER (WHERE contract_status <> 'Expired') AS live_contracts, count(*) AS contracts
  FROM typed_contracts GROUP BY manufacturer
), latest AS (
  SELECT * FROM equipment_inventory QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY exported_at DESC) = 1
), rows AS (
  SELECT i.asset_id, f.facility_name, i.manufacturer, i.equipment_type, i.warranty_expiration,
         CASE WHEN i.warranty_expiration < DATE '2026-02-17' THEN 'Expired'
              WHEN i.warranty_expiration < DATE '2026-02-17' + 90 THEN 'Expiring Soon' ELSE 'Active' END AS warranty_status,
         coalesce(c.live_contracts, 0) AS live_contracts, coalesce(c.contracts, 0)::BIGINT AS contracts
  FROM latest i JOIN facilities f ON i.facility_id = f.facility_id
  LEFT JOIN cover c ON i.manufacturer = c.manufacturer
)
SELECT DISTINCT asset_id, facility_name, manufacturer, equipment_type, warranty_expiration, warranty_status, contracts
FROM rows WHERE warranty_status IN ('Expired', 'Expiring Soon') AND live_contracts = 0
