-- version_attribute_changes: see the query of the same name.
SELECT brand_hist_id, ops_brand_id, p_id AS previous_hist_id,
       list_filter([CASE WHEN brand_name IS DISTINCT FROM p_brand_name THEN 'brand_name' END, CASE WHEN ups_account_number IS DISTINCT FROM p_ups_account_number THEN 'ups_account_number' END, CASE WHEN deleted_at IS DISTINCT FROM p_deleted_at THEN 'deleted_at' END, CASE WHEN short_code IS DISTINCT FROM p_short_code THEN 'short_code' END, CASE WHEN round_msrp IS DISTINCT FROM p_round_msrp THEN 'round_msrp' END, CASE WHEN show_brand_code IS DISTINCT FROM p_show_brand_code THEN 'show_brand_code' END, CASE WHEN ops_admin_vendor_id IS DISTINCT FROM p_ops_admin_vendor_id THEN 'ops_admin_vendor_id' END, CASE WHEN archived_at IS DISTINCT FROM p_archived_at THEN 'archived_at' END], lambda x: x IS NOT NULL) AS changed
FROM (SELECT *, lag(brand_hist_id) OVER w AS p_id, lag(brand_name) OVER w AS p_brand_name, lag(ups_account_number) OVER w AS p_ups_account_number, lag(deleted_at) OVER w AS p_deleted_at, lag(short_code) OVER w AS p_short_code, lag(round_msrp) OVER w AS p_round_msrp, lag(show_brand_code) OVER w AS p_show_brand_code, lag(ops_admin_vendor_id) OVER w AS p_ops_admin_vendor_id, lag(archived_at) OVER w AS p_archived_at FROM brand_history WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)) p WHERE p_id IS NOT NULL
