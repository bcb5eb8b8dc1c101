-- Row count of each operational table.
SELECT 'facilities' AS table_name, count(*)::BIGINT AS row_count FROM facilities
UNION ALL SELECT 'equipment_inventory', count(*)::BIGINT FROM equipment_inventory
UNION ALL SELECT 'work_orders', count(*)::BIGINT FROM work_orders
UNION ALL SELECT 'manufacturer_contracts', count(*)::BIGINT FROM manufacturer_contracts
