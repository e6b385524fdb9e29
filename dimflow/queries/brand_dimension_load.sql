-- brand_dimension_load: see the query of the same name.
WITH s AS (SELECT DISTINCT * FROM brand_changes WHERE dw_batch_id IN (SELECT DISTINCT id_batch FROM audit_log WHERE transname = 'ops#set_time_bounds#raw_inc##' AND status = 'end' AND id_batch > (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end'))),
ou AS (SELECT ops_brand_id, max(updated_at) AS ou, max(dw_batch_id) AS ob FROM brand_history
       WHERE to_time = TIMESTAMP '3000-01-01 00:00:00' GROUP BY 1),
j AS (SELECT s.*, ou.ou, ou.ob,
             max(s.updated_at) OVER (PARTITION BY s.id ORDER BY s.dw_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM s LEFT JOIN ou ON ou.ops_brand_id = s.id),
jb AS (SELECT *, CASE WHEN updated_at IS NULL THEN 'null_updated_at'
                      WHEN updated_at <= mb OR updated_at <= ou THEN 'not_later' END AS reason FROM j),
good AS (SELECT * FROM jb WHERE reason IS NULL AND (ob IS NULL OR dw_batch_id > ob)),
cand AS (SELECT brand_hist_id, brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, from_time, to_time, dw_batch_id, created_at, updated_at, archived_at, true AS is_o FROM brand_history WHERE to_time = TIMESTAMP '3000-01-01 00:00:00'
         UNION ALL
         SELECT dw_id, dw_id, id, lower(trim(name, ' ')), ups_account_number, deleted_at, short_code,
                round_msrp, show_brand_code, admin_vendor_id, updated_at, TIMESTAMP '3000-01-01 00:00:00', dw_batch_id,
                created_at, updated_at, archived_at, false FROM good),
seq AS (SELECT *, lag(brand_hist_id) OVER w AS p_id, lag(brand_name) OVER w AS p_brand_name, lag(ups_account_number) OVER w AS p_ups_account_number, lag(deleted_at) OVER w AS p_deleted_at, lag(short_code) OVER w AS p_short_code, lag(round_msrp) OVER w AS p_round_msrp, lag(show_brand_code) OVER w AS p_show_brand_code, lag(ops_admin_vendor_id) OVER w AS p_ops_admin_vendor_id, lag(archived_at) OVER w AS p_archived_at FROM cand
        WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)),
kept AS (SELECT * FROM seq WHERE is_o OR p_id IS NULL OR NOT (p_brand_name IS NOT DISTINCT FROM brand_name AND p_ups_account_number IS NOT DISTINCT FROM ups_account_number AND p_deleted_at IS NOT DISTINCT FROM deleted_at AND p_short_code IS NOT DISTINCT FROM short_code AND p_round_msrp IS NOT DISTINCT FROM round_msrp AND p_show_brand_code IS NOT DISTINCT FROM show_brand_code AND p_ops_admin_vendor_id IS NOT DISTINCT FROM ops_admin_vendor_id AND p_archived_at IS NOT DISTINCT FROM archived_at)),
ch AS (SELECT *, first_value(brand_id) OVER w AS f_bid, first_value(is_o) OVER w AS f_o,
              lead(brand_hist_id) OVER w AS n_id, lead(updated_at) OVER w AS n_upd
       FROM kept WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)),
out AS (SELECT brand_hist_id, f_bid AS brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at,
               short_code, round_msrp, show_brand_code, ops_admin_vendor_id,
               CASE WHEN is_o THEN from_time WHEN NOT f_o AND brand_hist_id = f_bid THEN created_at
                    ELSE updated_at END AS from_time,
               CASE WHEN n_id IS NULL THEN TIMESTAMP '3000-01-01 00:00:00' ELSE n_upd - INTERVAL 1 MICROSECOND END AS to_time,
               dw_batch_id, created_at, updated_at, archived_at, is_o, n_id
        FROM ch),
w AS (SELECT (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands#dimension#dw.dim_brands' AND status = 'end') AS lo,
             greatest((SELECT max(id_batch) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end'),
                      (SELECT max(id_batch) FROM audit_log WHERE transname = 'ops#set_time_bounds#raw_inc##' AND status = 'end'
                       AND id_batch > (SELECT coalesce(max(id_batch), -1) FROM audit_log
                                       WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end'))) AS hi),
d AS (SELECT brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, dw_batch_id, created_at, updated_at, archived_at FROM out, w WHERE to_time = TIMESTAMP '3000-01-01 00:00:00' AND dw_batch_id > w.lo AND w.lo < w.hi)
SELECT brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, dw_batch_id, created_at, updated_at, archived_at FROM brand_current WHERE brand_id NOT IN (SELECT brand_id FROM d)
UNION ALL
SELECT * FROM d
