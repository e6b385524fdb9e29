-- batch_watermark: see the query of the same name.
SELECT 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AS transname, CAST((SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end') AS INTEGER) AS watermark
