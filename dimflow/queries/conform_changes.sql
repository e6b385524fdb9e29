-- conform_changes: see the query of the same name.
SELECT DISTINCT dw_id AS brand_hist_id, dw_id AS brand_id, id AS ops_brand_id,
       lower(trim(name, ' ')) AS brand_name, ups_account_number, deleted_at, short_code, round_msrp,
       show_brand_code, admin_vendor_id AS ops_admin_vendor_id, updated_at AS from_time,
       TIMESTAMP '3000-01-01 00:00:00' AS to_time, dw_batch_id, created_at, updated_at, archived_at
FROM brand_changes
WHERE dw_batch_id = (SELECT min(id_batch) FROM (SELECT DISTINCT id_batch FROM audit_log WHERE transname = 'ops#set_time_bounds#raw_inc##' AND status = 'end' AND id_batch > (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end')) p)
