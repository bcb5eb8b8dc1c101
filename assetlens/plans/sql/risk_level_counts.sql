-- needs: maintenance_insights
-- Maintenance-view rows and distinct assets per risk label.
SELECT risk_level, count(*)::BIGINT AS view_rows, count(DISTINCT asset_id)::BIGINT AS distinct_assets
FROM maintenance_insights GROUP BY risk_level
