-- needs: equipment_360
-- Asset, certification, warranty and inspection row counts per facility name.
SELECT facility_name,
       count(*)::BIGINT AS total_assets,
       count(*) FILTER (WHERE operational_status = 'Active')::BIGINT AS active_assets,
       count(*) FILTER (WHERE operational_status = 'Under Maintenance')::BIGINT AS under_maintenance_assets,
       count(*) FILTER (WHERE operational_status = 'Decommissioned')::BIGINT AS decommissioned_assets,
       count(*) FILTER (WHERE has_certification)::BIGINT AS certified_assets,
       count(*) FILTER (WHERE NOT has_certification)::BIGINT AS uncertified_assets,
       count(*) FILTER (WHERE certification_status = 'PASS')::BIGINT AS pass_count,
       count(*) FILTER (WHERE certification_status = 'CONDITIONAL')::BIGINT AS conditional_count,
       count(*) FILTER (WHERE warranty_status = 'Expired')::BIGINT AS expired_warranties,
       count(*) FILTER (WHERE warranty_status = 'Expiring Soon')::BIGINT AS warranties_expiring_soon,
       count(*) FILTER (WHERE inspection_status = 'Overdue')::BIGINT AS overdue_inspections,
       count(*) FILTER (WHERE inspection_status = 'Due Soon')::BIGINT AS inspections_due_soon
FROM equipment_360
GROUP BY facility_name
