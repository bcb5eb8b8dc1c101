-- needs: work_order_summary, equipment_catalog, typed_contracts
-- Per-asset maintenance view with cost at 85 per labor hour and the five-way risk level.
WITH base AS (
  SELECT i.asset_id, i.model_number, i.equipment_type, i.manufacturer, i.serial_number, i.operational_status,
         f.facility_name, f.city, f.region,
         coalesce(w.total_work_orders, 0) AS total_work_orders,
         coalesce(w.completed_work_orders, 0) AS completed_work_orders,
         coalesce(w.open_work_orders, 0) AS open_work_orders,
         coalesce(w.emergency_repairs, 0) AS emergency_repairs,
         coalesce(w.corrective_repairs, 0) AS corrective_repairs,
         coalesce(w.preventive_maintenance_count, 0) AS preventive_maintenance_count,
         coalesce(w.total_labor_hours, 0.0) AS total_labor_hours,
         coalesce(w.total_parts_cost_usd, 0.0) AS total_parts_cost_usd,
         coalesce(w.total_downtime_hours, 0.0) AS total_downtime_hours,
         coalesce(w.avg_labor_hours_per_wo, 0.0) AS avg_labor_hours_per_wo,
         w.last_completed_wo, w.next_scheduled_wo,
         coalesce(w.critical_priority_count, 0) AS critical_priority_count,
         coalesce(w.high_priority_count, 0) AS high_priority_count,
         i.last_inspection_date, i.next_inspection_due
  FROM equipment_inventory i
  JOIN facilities f ON i.facility_id = f.facility_id
  LEFT JOIN work_order_summary w ON i.asset_id = w.asset_id
)
SELECT b.asset_id, b.model_number, b.equipment_type, b.manufacturer, b.serial_number, b.operational_status,
       b.facility_name, b.city, b.region, b.total_work_orders, b.completed_work_orders, b.open_work_orders,
       b.emergency_repairs, b.corrective_repairs, b.preventive_maintenance_count, b.total_labor_hours,
       b.total_parts_cost_usd, b.total_downtime_hours, b.avg_labor_hours_per_wo, b.last_completed_wo,
       b.next_scheduled_wo, b.critical_priority_count, b.high_priority_count,
       round(b.total_labor_hours::DECIMAL(38,10) * 85 + b.total_parts_cost_usd::DECIMAL(38,10), 2)::DOUBLE AS total_maintenance_cost_usd,
       c.certification_id, c.certification_status, c.safety_rating, c.compliance_standards,
       CASE WHEN c.certification_status = 'CONDITIONAL' AND b.open_work_orders > 0 THEN 'HIGH RISK — Conditional cert with open work orders'
            WHEN c.certification_status = 'CONDITIONAL' THEN 'MEDIUM RISK — Conditional certification'
            WHEN b.next_inspection_due < DATE '2026-02-17' THEN 'MEDIUM RISK — Overdue inspection'
            WHEN b.emergency_repairs >= 3 THEN 'ELEVATED — Frequent emergency repairs'
            ELSE 'NORMAL' END AS risk_level,
       b.last_inspection_date, b.next_inspection_due,
       CASE WHEN b.next_inspection_due < DATE '2026-02-17' THEN 'Overdue'
            WHEN b.next_inspection_due < DATE '2026-02-17' + 30 THEN 'Due Soon' ELSE 'Current' END AS inspection_status,
       k.contract_status, k.sla_response_hours
FROM base b
LEFT JOIN equipment_catalog c ON b.manufacturer = c.manufacturer AND b.equipment_type = c.equipment_type
LEFT JOIN typed_contracts k ON b.manufacturer = k.manufacturer
