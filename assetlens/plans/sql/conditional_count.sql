-- needs: equipment_360
-- Conditional asset rows and distinct conditional certificates.
SELECT count(*) FILTER (WHERE certification_status = 'CONDITIONAL')::BIGINT AS conditional_asset_rows,
       count(DISTINCT certification_id) FILTER (WHERE certification_status = 'CONDITIONAL')::BIGINT AS conditional_certificates
FROM equipment_360
