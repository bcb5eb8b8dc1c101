-- Fourteen maintenance aggregates per asset; sums exact in decimals, means in scaled integers.
SELECT asset_id,
       count(*)::BIGINT AS total_work_orders,
       count(*) FILTER (WHERE status = 'Completed')::BIGINT AS completed_work_orders,
       count(*) FILTER (WHERE status IN ('Open', 'In Progress'))::BIGINT AS open_work_orders,
       count(*) FILTER (WHERE work_order_type = 'Emergency Repair')::BIGINT AS emergency_repairs,
       count(*) FILTER (WHERE work_order_type = 'Corrective Repair')::BIGINT AS corrective_repairs,
       count(*) FILTER (WHERE work_order_type = 'Preventive Maintenance')::BIGINT AS preventive_maintenance_count,
       round(coalesce(sum(labor_hours::DECIMAL(38,10)), 0), 1)::DOUBLE AS total_labor_hours,
       round(coalesce(sum(parts_cost_usd::DECIMAL(38,10)), 0), 2)::DOUBLE AS total_parts_cost_usd,
       round(coalesce(sum(downtime_hours::DECIMAL(38,10)), 0), 1)::DOUBLE AS total_downtime_hours,
       CASE WHEN count(labor_hours) = 0 THEN 0.0
            ELSE ((2 * sum(round(labor_hours * 100)::HUGEINT) + 10 * count(labor_hours)) // (20 * count(labor_hours))) / 10.0
       END::DOUBLE AS avg_labor_hours_per_wo,
       max(completed_date) FILTER (WHERE status = 'Completed') AS last_completed_wo,
       min(scheduled_date) FILTER (WHERE status = 'Open') AS next_scheduled_wo,
       count(*) FILTER (WHERE priority = 'Critical')::BIGINT AS critical_priority_count,
       count(*) FILTER (WHERE priority = 'High')::BIGINT AS high_priority_count
FROM work_orders
GROUP BY asset_id
