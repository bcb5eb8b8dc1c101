-- needs: maintenance_insights
-- One maintenance-view row per asset: greatest certification id, then risk label.
SELECT * FROM maintenance_insights
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY certification_id DESC NULLS LAST, risk_level DESC) = 1
