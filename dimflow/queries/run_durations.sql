-- run_durations: see the query of the same name.
SELECT transname, id_batch, startdate, max(enddate) AS enddate,
       (epoch_us(max(enddate)) - epoch_us(startdate)) / 1e6 AS duration_seconds
FROM audit_log WHERE status = 'end' AND enddate IS NOT NULL
GROUP BY transname, id_batch, startdate
