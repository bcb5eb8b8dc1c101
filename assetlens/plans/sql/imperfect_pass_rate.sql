-- needs: equipment_360
-- Manufacturers below a 100% pass rate for Motor Control Centers.
SELECT * FROM (
  SELECT manufacturer,
         count(*) FILTER (WHERE has_certification)::BIGINT AS certified_assets,
         count(*) FILTER (WHERE certification_status = 'PASS')::BIGINT AS pass_count,
         ((2000 * count(*) FILTER (WHERE certification_status = 'PASS') + nullif(count(*) FILTER (WHERE has_certification), 0)) // (2 * nullif(count(*) FILTER (WHERE has_certification), 0)) / 10.0)::DOUBLE AS pass_rate
  FROM equipment_360 WHERE equipment_type = 'Motor Control Center'
  GROUP BY manufacturer
) WHERE pass_rate < 100
