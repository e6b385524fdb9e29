-- top_changed_brands: see the query of the same name.
SELECT CAST(row_number() OVER (ORDER BY versions DESC, ops_brand_id) AS INTEGER) AS rank, ops_brand_id, versions
FROM (SELECT ops_brand_id, count(*) AS versions FROM brand_history GROUP BY 1) c
ORDER BY versions DESC, ops_brand_id LIMIT 20
