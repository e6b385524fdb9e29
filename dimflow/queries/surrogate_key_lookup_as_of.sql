-- surrogate_key_lookup_as_of: see the query of the same name.
WITH f AS (SELECT DISTINCT dw_id, id, updated_at FROM brand_changes WHERE updated_at IS NOT NULL)
SELECT f.dw_id, f.id, f.updated_at,
       (SELECT arg_max(h.brand_id, h.brand_hist_id) FROM brand_history h
        WHERE h.ops_brand_id = f.id AND h.from_time <= f.updated_at AND f.updated_at <= h.to_time) AS brand_id
FROM f
