-- surrogate_key_map: see the query of the same name.
SELECT ops_brand_id, brand_id, count(*) AS versions, min(brand_hist_id) AS first_hist_id,
       max(brand_hist_id) AS last_hist_id, bool_or(coalesce(to_time = TIMESTAMP '3000-01-01 00:00:00', false)) AS is_open
FROM brand_history GROUP BY ops_brand_id, brand_id
