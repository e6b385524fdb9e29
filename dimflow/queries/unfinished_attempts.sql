-- unfinished_attempts: see the query of the same name.
WITH a AS (SELECT DISTINCT transname, id_batch, startdate FROM audit_log a1
            WHERE status = 'start'
              AND NOT EXISTS (SELECT 1 FROM audit_log a2 WHERE a2.status = 'end' AND a2.transname = a1.transname
                              AND a2.id_batch = a1.id_batch AND a2.startdate = a1.startdate))
SELECT transname, id_batch, startdate,
       EXISTS (SELECT 1 FROM audit_log r WHERE r.status = 'end' AND r.transname = a.transname AND r.id_batch = a.id_batch) AS retried
FROM a
