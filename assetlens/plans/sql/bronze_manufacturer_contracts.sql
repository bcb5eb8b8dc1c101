-- needs: typed_contracts
-- Every typed contract row as loaded.
SELECT * FROM typed_contracts
