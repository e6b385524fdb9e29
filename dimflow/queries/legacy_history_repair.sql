-- Every brand of the older warehouse as one chain, from version ids and update times alone.
WITH judged AS (
    SELECT *, max(updated_at) OVER (PARTITION BY ops_brand_id ORDER BY brand_hist_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM legacy_history),
good AS (
    SELECT *, row(brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, archived_at) AS state FROM judged WHERE updated_at > latest OR (updated_at IS NOT NULL AND latest IS NULL)),
compared AS (
    SELECT *, lag(state) OVER w AS before, lag(brand_hist_id) OVER w AS id_before
    FROM good WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)),
kept AS (SELECT * FROM compared WHERE id_before IS NULL OR state IS DISTINCT FROM before)
SELECT brand_hist_id, first_value(brand_hist_id) OVER w AS brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code,
       round_msrp, show_brand_code, ops_admin_vendor_id,
       CASE WHEN row_number() OVER w = 1 THEN created_at ELSE updated_at END AS from_time,
       coalesce(lead(updated_at) OVER w - INTERVAL 1 MICROSECOND, TIMESTAMP '3000-01-01 00:00:00') AS to_time,
       dw_batch_id, created_at, updated_at, archived_at
FROM kept WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)
