-- needs: equipment_catalog
SELECT first(spelling ORDER BY n DESC, spelling) AS manufacturer, count(*) AS spellings,
       sum(inventory)::BIGINT AS inventory_rows, sum(contract)::BIGINT AS contract_rows, sum(catalog)::BIGINT AS catalog_rows,
       CASE WHEN sum(contract) > 0 THEN coalesce(sum(inventory) FILTER (contract = 0), 0) ELSE 0 END::BIGINT AS lost_contract_rows,
       CASE WHEN sum(catalog) > 0 THEN coalesce(sum(inventory) FILTER (catalog = 0), 0) ELSE 0 END::BIGINT AS lost_catalog_rows
FROM (SELECT manufacturer AS spelling, count(*) AS n, count(*) FILTER (t = 1) AS inventory, count(*) FILTER (t = 2) AS contract, count(*) FILTER (t = 3) AS catalog
      FROM (SELECT manufacturer, 1 AS t FROM equipment_inventory UNION ALL SELECT manufacturer, 2 FROM manufacturer_contracts
            UNION ALL SELECT manufacturer, 3 FROM equipment_catalog)
      WHERE trim(manufacturer, ' ') <> '' GROUP BY manufacturer)
GROUP BY lower(trim(spelling, ' '))
