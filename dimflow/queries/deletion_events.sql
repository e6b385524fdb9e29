-- deletion_events: see the query of the same name.
SELECT brand_hist_id, ops_brand_id,
       CASE WHEN deleted_at IS NOT NULL AND (p_id IS NULL OR p_deleted_at IS NULL) THEN 'delete'
            WHEN deleted_at IS NULL AND p_id IS NOT NULL AND p_deleted_at IS NOT NULL THEN 'restore' END AS event,
       from_time AS at
FROM (SELECT *, lag(brand_hist_id) OVER w AS p_id, lag(brand_name) OVER w AS p_brand_name, lag(ups_account_number) OVER w AS p_ups_account_number, lag(deleted_at) OVER w AS p_deleted_at, lag(short_code) OVER w AS p_short_code, lag(round_msrp) OVER w AS p_round_msrp, lag(show_brand_code) OVER w AS p_show_brand_code, lag(ops_admin_vendor_id) OVER w AS p_ops_admin_vendor_id, lag(archived_at) OVER w AS p_archived_at FROM brand_history WINDOW w AS (PARTITION BY ops_brand_id ORDER BY brand_hist_id)) p WHERE event IS NOT NULL
