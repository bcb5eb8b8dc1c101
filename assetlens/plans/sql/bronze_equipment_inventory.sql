-- Every equipment_inventory row as landed, repeats included.
SELECT * FROM equipment_inventory
