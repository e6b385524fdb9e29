-- prior_upstream_batch: see the query of the same name.
SELECT CAST(lo AS INTEGER) AS dw_batch_id,
       CAST((SELECT max(id_batch) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end' AND id_batch < lo) AS INTEGER) AS prior_hist_batch_id
FROM (SELECT (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands#dimension#dw.dim_brands' AND status = 'end') AS lo) m
