-- refresh_window: see the query of the same name.
SELECT * FROM (
  SELECT CAST((SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands#dimension#dw.dim_brands' AND status = 'end') AS INTEGER) AS dw_batch_id,
         CAST((SELECT max(id_batch) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end') AS INTEGER) AS max_hist_batch_id,
         'raw_inc_ops#dim_brands#dimension#dw.dim_brands' AS transname_target) w
WHERE max_hist_batch_id IS NOT NULL AND dw_batch_id < max_hist_batch_id
