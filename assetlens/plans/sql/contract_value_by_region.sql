-- needs: equipment_360
-- Distinct-amount contract value, rows and distinct contracts per region.
SELECT region,
       round(sum(DISTINCT contract_annual_value_usd::DECIMAL(38,10)), 2)::DOUBLE AS total_contract_value_usd,
       count(*)::BIGINT AS total_assets,
       count(DISTINCT contract_id)::BIGINT AS contracts
FROM equipment_360
GROUP BY region
