-- history_integrity_violations: see the query of the same name.
WITH p AS (SELECT *, lag(to_time) OVER (PARTITION BY ops_brand_id ORDER BY brand_hist_id) AS p_to,
                  lag(brand_hist_id) OVER (PARTITION BY ops_brand_id ORDER BY brand_hist_id) AS p_id
           FROM brand_history),
g AS (SELECT ops_brand_id, count(*) AS versions,
             count(*) FILTER (WHERE to_time = TIMESTAMP '3000-01-01 00:00:00') AS open_versions,
             count(DISTINCT brand_id) AS surrogate_keys,
             count(*) FILTER (WHERE p_id IS NOT NULL AND from_time > p_to + INTERVAL 1 MICROSECOND) AS gaps,
             count(*) FILTER (WHERE p_id IS NOT NULL AND from_time <= p_to) AS "overlaps",
             count(*) FILTER (WHERE from_time IS NULL OR to_time IS NULL OR to_time < from_time) AS inverted
      FROM p GROUP BY ops_brand_id)
SELECT * FROM g WHERE open_versions <> 1 OR surrogate_keys > 1 OR gaps > 0 OR "overlaps" > 0 OR inverted > 0
