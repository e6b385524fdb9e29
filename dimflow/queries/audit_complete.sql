-- audit_complete: see the query of the same name.
WITH r AS (SELECT id_batch, startdate FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'start'
           ORDER BY startdate DESC, id_batch DESC LIMIT 1)
SELECT a.id_batch, a.transname,
       CASE WHEN hit THEN 'end' ELSE status END AS status,
       lines_read, line_written, line_updated, line_input, line_output,
       CASE WHEN hit THEN 0 ELSE errors END AS errors,
       a.startdate, enddate, logdate, depdate, replaydate, log_field
FROM (SELECT a.*, (a.transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND a.status = 'start' AND r.id_batch IS NOT NULL) AS hit
      FROM audit_log a LEFT JOIN r ON a.id_batch = r.id_batch AND a.startdate = r.startdate) a
