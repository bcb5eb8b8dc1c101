-- Every work_orders row as landed, repeats included.
SELECT * FROM work_orders
