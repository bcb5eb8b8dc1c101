-- needs: equipment_360, maintenance_per_asset
-- Headline figures for the whole estate in one row.
SELECT count(*)::BIGINT AS total_assets,
       count(*) FILTER (WHERE e.has_certification)::BIGINT AS certified_assets,
       ((2000 * count(*) FILTER (WHERE e.certification_status = 'PASS') + nullif(count(*) FILTER (WHERE e.has_certification), 0)) // (2 * nullif(count(*) FILTER (WHERE e.has_certification), 0)) / 10.0)::DOUBLE AS pass_rate,
       round(sum(DISTINCT e.contract_annual_value_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_contract_value_usd,
       count(DISTINCT e.facility_name)::BIGINT AS distinct_facilities,
       count(DISTINCT e.manufacturer)::BIGINT AS distinct_manufacturers,
       round(sum(m.total_maintenance_cost_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_maintenance_cost_usd
FROM equipment_360 e LEFT JOIN maintenance_per_asset m ON e.asset_id = m.asset_id
