-- needs: equipment_360
-- Pass rate, value, weight, temperature range and distinct counts per equipment type.
-- Means are rounded half up in scaled integers (cents or tenths), which is exact for the stored decimals.
WITH r AS (
  SELECT *, round(purchase_price_usd * 100)::HUGEINT AS price_c, round(weight_kg * 10)::HUGEINT AS weight_t,
         round((operating_temp_max_c - operating_temp_min_c) * 10)::HUGEINT AS range_t
  FROM equipment_360
)
SELECT equipment_type,
       ((2000 * count(*) FILTER (WHERE certification_status = 'PASS') + nullif(count(*) FILTER (WHERE has_certification), 0)) // (2 * nullif(count(*) FILTER (WHERE has_certification), 0)) / 10.0)::DOUBLE AS pass_rate,
       round(sum(purchase_price_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_purchase_value_usd,
       (sign(sum(price_c)) * ((2 * abs(sum(price_c)) + count(price_c)) // (2 * count(price_c))) / 100.0)::DOUBLE AS avg_purchase_price_usd,
       round(sum(DISTINCT contract_annual_value_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_contract_value_usd,
       (sign(sum(weight_t)) * ((2 * abs(sum(weight_t)) + count(weight_t)) // (2 * count(weight_t))) / 10.0)::DOUBLE AS average_weight_kg,
       (sign(sum(range_t)) * ((2 * abs(sum(range_t)) + count(range_t)) // (2 * count(range_t))) / 10.0)::DOUBLE AS avg_operating_temp_range_c,
       count(DISTINCT facility_name)::BIGINT AS distinct_facilities,
       count(DISTINCT manufacturer)::BIGINT AS distinct_manufacturers
FROM r
GROUP BY equipment_type
