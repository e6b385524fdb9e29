-- dimension_rollback: see the query of the same name.
WITH last AS (
    SELECT coalesce(max(id_batch), -1) AS b FROM audit_log
    WHERE transname = 'raw_inc_ops#dim_brands#dimension#dw.dim_brands' AND status = 'end'
), followed AS (
    SELECT h.*, b, lead(dw_batch_id) OVER w > b AND to_time IS NOT DISTINCT FROM lead(updated_at) OVER w - INTERVAL 1 MICROSECOND AS was_ended
    FROM brand_history h, last WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)
)
SELECT brand_hist_id, brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp,
       show_brand_code, ops_admin_vendor_id, from_time,
       CASE WHEN was_ended IS NOT TRUE THEN to_time
            WHEN lead(brand_hist_id) OVER w IS NULL THEN TIMESTAMP '3000-01-01 00:00:00'
            ELSE lead(updated_at) OVER w - INTERVAL 1 MICROSECOND END AS to_time,
       dw_batch_id, created_at, updated_at, archived_at
FROM followed WHERE dw_batch_id <= b WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)
