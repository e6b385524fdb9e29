-- run_duration_summary: see the query of the same name.
WITH r AS (SELECT transname, id_batch, startdate,
                  (epoch_us(max(enddate)) - epoch_us(startdate)) / 1e6 AS d
           FROM audit_log WHERE status = 'end' AND enddate IS NOT NULL
           GROUP BY transname, id_batch, startdate)
SELECT transname, count(*) AS runs, min(d) AS min_seconds, median(d) AS median_seconds, max(d) AS max_seconds
FROM r GROUP BY transname
