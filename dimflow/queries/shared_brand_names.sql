-- shared_brand_names: see the query of the same name.
SELECT brand_name, count(DISTINCT ops_brand_id) AS brands, min(ops_brand_id) AS first_ops_brand_id
FROM brand_history WHERE to_time = TIMESTAMP '3000-01-01 00:00:00' AND brand_name IS NOT NULL
GROUP BY brand_name HAVING count(DISTINCT ops_brand_id) > 1
