-- audit_stamp_end: see the query of the same name.
WITH r AS (SELECT id_batch, startdate FROM audit_log WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND status = 'end'
           ORDER BY startdate DESC, id_batch DESC LIMIT 1)
SELECT a.id_batch, a.transname, status, lines_read, line_written, line_updated, line_input, line_output, errors,
       a.startdate,
       CASE WHEN hit THEN TIMESTAMP '2024-07-01 00:05:00' ELSE enddate END AS enddate,
       logdate, depdate, replaydate, log_field
FROM (SELECT a.*, (a.transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' AND a.status = 'end' AND r.id_batch IS NOT NULL) AS hit
      FROM audit_log a LEFT JOIN r ON a.id_batch = r.id_batch AND a.startdate = r.startdate) a
