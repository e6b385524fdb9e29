-- Captures of loaded batches against the newest version of their brand at or below their id.
WITH captures AS (
    SELECT DISTINCT dw_id, id, dw_batch_id, row(lower(trim(name, ' ')), ups_account_number, deleted_at, short_code, round_msrp,
                                                show_brand_code, admin_vendor_id, archived_at) AS state
    FROM brand_changes WHERE dw_batch_id IN (SELECT id_batch FROM audit_log WHERE status = 'end' AND transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist')),
found AS (
    SELECT c.*, h.brand_hist_id, row(h.brand_name, h.ups_account_number, h.deleted_at, h.short_code, h.round_msrp, h.show_brand_code, h.ops_admin_vendor_id, h.archived_at) AS held
    FROM captures c ASOF LEFT JOIN brand_history h ON c.id = h.ops_brand_id AND c.dw_id >= h.brand_hist_id)
SELECT dw_id, id, dw_batch_id, CASE WHEN brand_hist_id IS NULL THEN 'no_version' ELSE 'differs' END AS issue, brand_hist_id
FROM found WHERE brand_hist_id IS NULL OR state IS DISTINCT FROM held
