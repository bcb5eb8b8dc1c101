-- Every facilities row as landed, repeats included.
SELECT * FROM facilities
