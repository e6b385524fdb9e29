-- audit_start: see the query of the same name.
SELECT id_batch, transname, status, lines_read, line_written, line_updated, line_input, line_output, errors, startdate, enddate, logdate, depdate, replaydate, log_field FROM audit_log
UNION ALL
SELECT CAST(b AS INTEGER), 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist', 'start', NULL, NULL, NULL, NULL, NULL, NULL,
       TIMESTAMP '2024-07-01 00:00:00', NULL, NULL, NULL, NULL, NULL
FROM (SELECT (SELECT min(id_batch) FROM (SELECT DISTINCT id_batch FROM audit_log WHERE transname = 'ops#set_time_bounds#raw_inc##' AND status = 'end' AND id_batch > (SELECT coalesce(max(id_batch), -1) FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end')) p) AS b) x WHERE b IS NOT NULL
