-- job_watermarks: see the query of the same name.
SELECT transname,
       CAST(coalesce(max(CASE WHEN status = 'end' THEN id_batch END), -1) AS INTEGER) AS watermark,
       count(DISTINCT CASE WHEN status = 'end' THEN id_batch END) AS finished_batches,
       count(DISTINCT (id_batch, startdate)) AS attempts
FROM audit_log GROUP BY transname
