-- batch_latency: see the query of the same name.
WITH f AS (SELECT * FROM audit_log WHERE status = 'end' AND enddate IS NOT NULL),
e AS (SELECT id_batch, max(enddate) AS extract_end FROM f WHERE transname = 'ops#set_time_bounds#raw_inc##' GROUP BY 1),
h AS (SELECT id_batch, min(enddate) AS history_end FROM f WHERE transname = 'raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist' GROUP BY 1)
SELECT e.id_batch AS dw_batch_id, extract_end, history_end,
       (epoch_us(history_end) - epoch_us(extract_end)) / 1e6 AS latency_seconds
FROM e JOIN h USING (id_batch)
