-- top_captured_brands: see the query of the same name.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, id) AS INTEGER) AS rank, id, rows,
       rows / (SELECT count(*) FROM brand_changes) AS share
FROM (SELECT id, count(*) AS rows FROM brand_changes GROUP BY 1) c
ORDER BY rows DESC, id LIMIT 10
