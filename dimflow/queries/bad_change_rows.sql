-- bad_change_rows: see the query of the same name.
WITH s AS (SELECT DISTINCT * FROM brand_changes WHERE dw_batch_id IN (SELECT DISTINCT id_batch FROM audit_log WHERE transname = 'ops#set_time_bounds#raw_inc##' AND status = 'end' AND id_batch > (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end'))),
ou AS (SELECT ops_brand_id, max(updated_at) AS ou, max(dw_batch_id) AS ob FROM brand_history
       WHERE to_time = TIMESTAMP '3000-01-01 00:00:00' GROUP BY 1),
j AS (SELECT s.*, ou.ou, ou.ob,
             max(s.updated_at) OVER (PARTITION BY s.id ORDER BY s.dw_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM s LEFT JOIN ou ON ou.ops_brand_id = s.id),
jb AS (SELECT *, CASE WHEN updated_at IS NULL THEN 'null_updated_at'
                      WHEN updated_at <= mb OR updated_at <= ou THEN 'not_later' END AS reason FROM j)
SELECT dw_id, id, dw_batch_id, updated_at, reason FROM jb WHERE reason IS NOT NULL
