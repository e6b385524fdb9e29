-- attribute_change_counts: see the query of the same name.
WITH p AS (SELECT *, lag(brand_hist_id) OVER w AS p_id, lag(brand_name) OVER w AS p_brand_name, lag(ups_account_number) OVER w AS p_ups_account_number, lag(deleted_at) OVER w AS p_deleted_at, lag(short_code) OVER w AS p_short_code, lag(round_msrp) OVER w AS p_round_msrp, lag(show_brand_code) OVER w AS p_show_brand_code, lag(ops_admin_vendor_id) OVER w AS p_ops_admin_vendor_id, lag(archived_at) OVER w AS p_archived_at FROM brand_history WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id))
SELECT 'brand_name' AS attribute, count(*) FILTER (WHERE p_id IS NOT NULL AND brand_name IS DISTINCT FROM p_brand_name) AS changes FROM p
UNION ALL SELECT 'ups_account_number' AS attribute, count(*) FILTER (WHERE p_id IS NOT NULL AND ups_account_number IS DISTINCT FROM p_ups_account_number) AS changes FROM p
UNION ALL SELECT 'deleted_at' AS attribute, count(*) FILTER (WHERE p_id IS NOT NULL AND deleted_at IS DISTINCT FROM p_deleted_at) AS changes FROM p
UNION ALL SELECT 'short_code' AS attribute, count(*) FILTER (WHERE p_id IS NOT NULL AND short_code IS DISTINCT FROM p_short_code) AS changes FROM p
UNION ALL SELECT 'round_msrp' AS attribute, count(*) FILTER (WHERE p_id IS NOT NULL AND round_msrp IS DISTINCT FROM p_round_msrp) AS changes FROM p
UNION ALL SELECT 'show_brand_code' AS attribute, count(*) FILTER (WHERE p_id IS NOT NULL AND show_brand_code IS DISTINCT FROM p_show_brand_code) AS changes FROM p
UNION ALL SELECT 'ops_admin_vendor_id' AS attribute, count(*) FILTER (WHERE p_id IS NOT NULL AND ops_admin_vendor_id IS DISTINCT FROM p_ops_admin_vendor_id) AS changes FROM p
UNION ALL SELECT 'archived_at' AS attribute, count(*) FILTER (WHERE p_id IS NOT NULL AND archived_at IS DISTINCT FROM p_archived_at) AS changes FROM p
