-- current_delta: see the query of the same name.
SELECT brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, dw_batch_id, created_at, updated_at, archived_at FROM brand_history WHERE to_time = TIMESTAMP '3000-01-01 00:00:00' AND dw_batch_id > (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands#dimension#dw.dim_brands' AND status = 'end')
