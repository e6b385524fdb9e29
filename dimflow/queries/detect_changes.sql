-- detect_changes: see the query of the same name.
WITH c AS (SELECT DISTINCT dw_id AS brand_hist_id, dw_id AS brand_id, id AS ops_brand_id,
       lower(trim(name, ' ')) AS brand_name, ups_account_number, deleted_at, short_code, round_msrp,
       show_brand_code, admin_vendor_id AS ops_admin_vendor_id, updated_at AS from_time,
       TIMESTAMP '3000-01-01 00:00:00' AS to_time, dw_batch_id, created_at, updated_at, archived_at
FROM brand_changes
           WHERE dw_batch_id = (SELECT min(id_batch) FROM (SELECT DISTINCT id_batch FROM audit_log WHERE transname = 'ops#set_time_bounds#raw_inc##' AND status = 'end' AND id_batch > (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end')) p)),
o AS (SELECT * FROM brand_history WHERE to_time = TIMESTAMP '3000-01-01 00:00:00')
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM o WHERE o.ops_brand_id = c.ops_brand_id AND o.brand_name IS NOT DISTINCT FROM c.brand_name AND o.ups_account_number IS NOT DISTINCT FROM c.ups_account_number AND o.deleted_at IS NOT DISTINCT FROM c.deleted_at AND o.short_code IS NOT DISTINCT FROM c.short_code AND o.round_msrp IS NOT DISTINCT FROM c.round_msrp AND o.show_brand_code IS NOT DISTINCT FROM c.show_brand_code AND o.ops_admin_vendor_id IS NOT DISTINCT FROM c.ops_admin_vendor_id AND o.archived_at IS NOT DISTINCT FROM c.archived_at)
