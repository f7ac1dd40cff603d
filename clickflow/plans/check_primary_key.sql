-- Product keys of the result table that are NULL or on two or more rows.
SELECT product_id, count(*) AS row_count FROM loaded_totals GROUP BY product_id
HAVING product_id IS NULL OR count(*) > 1
