-- history_as_of: see the query of the same name.
SELECT brand_hist_id, brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, from_time, to_time, dw_batch_id, created_at, updated_at, archived_at FROM brand_history WHERE from_time <= TIMESTAMP '2024-05-01 00:00:00' AND TIMESTAMP '2024-05-01 00:00:00' <= to_time
