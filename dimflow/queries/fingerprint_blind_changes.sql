-- fingerprint_blind_changes: see the query of the same name.
SELECT brand_hist_id, p_id AS previous_hist_id, ops_brand_id
FROM (SELECT *, lag(brand_hist_id) OVER w AS p_id, lag(brand_name) OVER w AS p_brand_name, lag(ups_account_number) OVER w AS p_ups_account_number, lag(deleted_at) OVER w AS p_deleted_at, lag(short_code) OVER w AS p_short_code, lag(round_msrp) OVER w AS p_round_msrp, lag(show_brand_code) OVER w AS p_show_brand_code, lag(ops_admin_vendor_id) OVER w AS p_ops_admin_vendor_id, lag(archived_at) OVER w AS p_archived_at FROM brand_history WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)) p
WHERE p_id IS NOT NULL AND NOT (p_brand_name IS NOT DISTINCT FROM brand_name AND p_ups_account_number IS NOT DISTINCT FROM ups_account_number AND p_deleted_at IS NOT DISTINCT FROM deleted_at AND p_short_code IS NOT DISTINCT FROM short_code AND p_round_msrp IS NOT DISTINCT FROM round_msrp AND p_show_brand_code IS NOT DISTINCT FROM show_brand_code AND p_ops_admin_vendor_id IS NOT DISTINCT FROM ops_admin_vendor_id AND p_archived_at IS NOT DISTINCT FROM archived_at)
  AND coalesce(brand_name, '-1') = coalesce(p_brand_name, '-1') AND coalesce(ups_account_number, '0') = coalesce(p_ups_account_number, '0') AND coalesce(deleted_at, TIMESTAMP '1000-01-01 00:00:00') = coalesce(p_deleted_at, TIMESTAMP '1000-01-01 00:00:00') AND coalesce(short_code, -1) = coalesce(p_short_code, -1) AND coalesce(round_msrp, -1) = coalesce(p_round_msrp, -1) AND coalesce(show_brand_code, -1) = coalesce(p_show_brand_code, -1) AND coalesce(ops_admin_vendor_id, -1) = coalesce(p_ops_admin_vendor_id, -1) AND coalesce(archived_at, TIMESTAMP '1000-01-01 00:00:00') = coalesce(p_archived_at, TIMESTAMP '1000-01-01 00:00:00')
