-- revised_rows_with_delta: see the query of the same name.
SELECT c.brand_id, c.ops_brand_id, c.brand_name, c.ups_account_number, c.deleted_at, c.short_code, c.round_msrp, c.show_brand_code, c.ops_admin_vendor_id, c.dw_batch_id, c.created_at, c.updated_at, c.archived_at FROM brand_current c
JOIN brand_history h ON h.brand_id = c.brand_id
WHERE h.to_time <> TIMESTAMP '3000-01-01 00:00:00' AND h.dw_batch_id <= (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands#dimension#dw.dim_brands' AND status = 'end')
UNION ALL
SELECT brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, dw_batch_id, created_at, updated_at, archived_at FROM brand_history WHERE to_time = TIMESTAMP '3000-01-01 00:00:00' AND dw_batch_id > (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands#dimension#dw.dim_brands' AND status = 'end')
