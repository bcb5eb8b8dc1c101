-- needs: equipment_360
-- Pass rate for every equipment type and manufacturer pair.
SELECT equipment_type, manufacturer,
       count(*)::BIGINT AS total_assets,
       count(*) FILTER (WHERE has_certification)::BIGINT AS certified_assets,
       count(*) FILTER (WHERE certification_status = 'PASS')::BIGINT AS pass_count,
       ((2000 * count(*) FILTER (WHERE certification_status = 'PASS') + nullif(count(*) FILTER (WHERE has_certification), 0)) // (2 * nullif(count(*) FILTER (WHERE has_certification), 0)) / 10.0)::DOUBLE AS pass_rate
FROM equipment_360
GROUP BY equipment_type, manufacturer
