-- version_lifetime_stats: see the query of the same name.
SELECT ops_brand_id, count(*) AS closed_versions, avg(life) AS mean_seconds, max(life) AS max_seconds
FROM (SELECT ops_brand_id, (epoch_us(to_time) - epoch_us(from_time) + 1) / 1e6 AS life FROM brand_history WHERE from_time IS NOT NULL AND to_time IS NOT NULL AND to_time <> TIMESTAMP '3000-01-01 00:00:00') l GROUP BY ops_brand_id
