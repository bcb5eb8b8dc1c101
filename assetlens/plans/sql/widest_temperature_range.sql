-- needs: equipment_360
-- Five equipment types with the widest mean operating range (tenths, rounded half up).
WITH r AS (
  SELECT equipment_type, round((operating_temp_max_c - operating_temp_min_c) * 10)::HUGEINT AS t FROM equipment_360
), g AS (
  SELECT equipment_type,
         (sign(sum(t)) * ((2 * abs(sum(t)) + count(t)) // (2 * count(t))) / 10.0)::DOUBLE AS avg_operating_temp_range_c
  FROM r GROUP BY equipment_type HAVING count(t) > 0
)
SELECT row_number() OVER (ORDER BY avg_operating_temp_range_c DESC, equipment_type ASC NULLS FIRST)::INTEGER AS rank,
       equipment_type, avg_operating_temp_range_c
FROM g
ORDER BY rank
LIMIT 5
