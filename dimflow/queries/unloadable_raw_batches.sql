-- unloadable_raw_batches: see the query of the same name.
WITH b AS (SELECT dw_batch_id, count(*) AS rows FROM brand_changes GROUP BY 1),
done AS (SELECT DISTINCT id_batch FROM audit_log WHERE transname = 'ops#set_time_bounds#raw_inc##' AND status = 'end'),
late AS (SELECT DISTINCT id_batch FROM done WHERE id_batch < (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end')
         AND id_batch NOT IN (SELECT id_batch FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end'))
SELECT dw_batch_id, CASE WHEN dw_batch_id NOT IN (SELECT id_batch FROM done) THEN 'unfinished'
                         WHEN dw_batch_id IN (SELECT id_batch FROM late) THEN 'late' END AS reason, rows
FROM b WHERE reason IS NOT NULL
