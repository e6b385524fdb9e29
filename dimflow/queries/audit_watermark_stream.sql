-- audit_watermark_stream: see the query of the same name.
SELECT transname, CAST(coalesce(max(CASE WHEN status = 'end' THEN id_batch END), -1) AS INTEGER) AS watermark
FROM audit_log GROUP BY transname
