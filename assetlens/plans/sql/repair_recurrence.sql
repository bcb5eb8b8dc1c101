SELECT i.equipment_type, i.manufacturer, count(DISTINCT i.asset_id) AS assets, count(b.day) AS breakdowns,
       count(*) FILTER (b.gap <= 30) AS repeats, avg(b.gap) AS mean_days_between
FROM (SELECT * FROM equipment_inventory WHERE asset_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY exported_at DESC NULLS LAST, equipment_type DESC NULLS LAST, manufacturer DESC NULLS LAST) = 1) i
LEFT JOIN (SELECT asset_id, day, day - lag(day) OVER (PARTITION BY asset_id ORDER BY day) AS gap
           FROM (SELECT DISTINCT asset_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM work_orders
                 WHERE work_order_type IN ('Corrective Repair', 'Emergency Repair') AND status <> 'Cancelled')) b USING (asset_id)
GROUP BY ALL
