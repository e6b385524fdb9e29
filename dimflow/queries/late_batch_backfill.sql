-- Captures of batches that finished below the history's watermark, put between the versions of their brands.
WITH late AS (
    SELECT DISTINCT id_batch FROM audit_log WHERE transname = 'ops#set_time_bounds#raw_inc##' AND status = 'end'
      AND id_batch < (SELECT max(id_batch) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end')
      AND id_batch NOT IN (SELECT id_batch FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end')),
rows AS (
    SELECT brand_hist_id, brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, from_time, to_time, dw_batch_id, created_at, updated_at, archived_at, false AS is_late FROM brand_history
    UNION ALL
    SELECT DISTINCT dw_id, NULL, id, lower(trim(name, ' ')), ups_account_number, deleted_at, short_code, round_msrp, show_brand_code,
           admin_vendor_id, updated_at, TIMESTAMP '3000-01-01 00:00:00', dw_batch_id, created_at, updated_at, archived_at, true
    FROM brand_changes WHERE dw_batch_id IN (FROM late) AND dw_id NOT IN (SELECT brand_hist_id FROM brand_history)),
judged AS (
    SELECT *, row(brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, archived_at) AS state,
           max(updated_at) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest,
           min(updated_at) FILTER (NOT is_late) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_one
    FROM rows WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)),
good AS (
    SELECT * FROM judged WHERE NOT is_late OR (updated_at IS NOT NULL AND coalesce(updated_at > latest, true) AND coalesce(updated_at < next_one, true))),
compared AS (
    SELECT *, lag(state) OVER w AS before, lag(brand_hist_id) OVER w AS id_before FROM good WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)),
kept AS (SELECT * FROM compared WHERE NOT is_late OR id_before IS NULL OR state IS DISTINCT FROM before),
marked AS (
    SELECT *, bool_or(is_late) OVER (PARTITION BY ops_brand_id) AS changed,
           arg_min(brand_id, brand_hist_id) FILTER (NOT is_late) OVER (PARTITION BY ops_brand_id) AS own_key,
           min(brand_hist_id) OVER (PARTITION BY ops_brand_id) AS first_id,
           row_number() OVER w AS n, lead(brand_hist_id) OVER w AS next_id, lead(updated_at) OVER w AS next_time
    FROM kept WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id))
SELECT brand_hist_id, CASE WHEN is_late THEN coalesce(own_key, first_id) ELSE brand_id END AS brand_id, ops_brand_id, brand_name,
       ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id,
       CASE WHEN NOT changed THEN from_time WHEN n = 1 THEN created_at ELSE updated_at END AS from_time,
       CASE WHEN NOT changed THEN to_time WHEN next_id IS NULL THEN TIMESTAMP '3000-01-01 00:00:00' ELSE next_time - INTERVAL 1 MICROSECOND END AS to_time,
       dw_batch_id, created_at, updated_at, archived_at
FROM marked
