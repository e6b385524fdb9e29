-- next_pending_batch: see the query of the same name.
SELECT id_batch AS dw_batch_id, 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AS transname_target FROM (SELECT DISTINCT id_batch FROM audit_log WHERE transname = 'ops#set_time_bounds#raw_inc##' AND status = 'end' AND id_batch > (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end')) p ORDER BY 1 LIMIT 1
