-- needs: maintenance_insights
-- Total maintenance cost per facility over maintenance-view rows, fan-out included.
SELECT facility_name, round(sum(total_maintenance_cost_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_maintenance_cost_usd
FROM maintenance_insights GROUP BY facility_name
