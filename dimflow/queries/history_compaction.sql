-- history_compaction: see the query of the same name.
WITH p AS (SELECT *, lag(brand_hist_id) OVER w AS p_id, lag(brand_name) OVER w AS p_brand_name, lag(ups_account_number) OVER w AS p_ups_account_number, lag(deleted_at) OVER w AS p_deleted_at, lag(short_code) OVER w AS p_short_code, lag(round_msrp) OVER w AS p_round_msrp, lag(show_brand_code) OVER w AS p_show_brand_code, lag(ops_admin_vendor_id) OVER w AS p_ops_admin_vendor_id, lag(archived_at) OVER w AS p_archived_at FROM brand_history WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)),
r AS (SELECT *, sum(CASE WHEN p_id IS NULL OR NOT (p_brand_name IS NOT DISTINCT FROM brand_name AND p_ups_account_number IS NOT DISTINCT FROM ups_account_number AND p_deleted_at IS NOT DISTINCT FROM deleted_at AND p_short_code IS NOT DISTINCT FROM short_code AND p_round_msrp IS NOT DISTINCT FROM round_msrp AND p_show_brand_code IS NOT DISTINCT FROM show_brand_code AND p_ops_admin_vendor_id IS NOT DISTINCT FROM ops_admin_vendor_id AND p_archived_at IS NOT DISTINCT FROM archived_at) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY ops_brand_id ORDER BY brand_hist_id) AS run FROM p),
l AS (SELECT ops_brand_id, run, arg_max(to_time, brand_hist_id) AS last_to, min(brand_hist_id) AS first_id
      FROM r GROUP BY ops_brand_id, run)
SELECT r.brand_hist_id, brand_id, r.ops_brand_id, brand_name, ups_account_number, deleted_at, short_code,
       round_msrp, show_brand_code, ops_admin_vendor_id, from_time, l.last_to AS to_time, dw_batch_id,
       created_at, updated_at, archived_at
FROM r JOIN l ON l.ops_brand_id = r.ops_brand_id AND l.run = r.run AND l.first_id = r.brand_hist_id
