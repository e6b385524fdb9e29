-- Brands whose version at the second moment is not that at the first.
WITH at1 AS (
    SELECT *, row(brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, archived_at) AS state FROM brand_history WHERE from_time <= TIMESTAMP '2024-05-01 00:00:00' AND to_time >= TIMESTAMP '2024-05-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY ops_brand_id ORDER BY brand_hist_id DESC) = 1),
at2 AS (
    SELECT *, row(brand_id, brand_name, ups_account_number, deleted_at, short_code, round_msrp, show_brand_code, ops_admin_vendor_id, archived_at) AS state FROM brand_history WHERE from_time <= TIMESTAMP '2024-05-15 00:00:00' AND to_time >= TIMESTAMP '2024-05-15 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY ops_brand_id ORDER BY brand_hist_id DESC) = 1)
SELECT n.ops_brand_id, 'added' AS change, NULL AS old_hist_id, n.brand_hist_id AS new_hist_id, n.brand_id, n.brand_name, n.ups_account_number, n.deleted_at, n.short_code, n.round_msrp, n.show_brand_code, n.ops_admin_vendor_id, n.archived_at
FROM at2 n WHERE n.ops_brand_id NOT IN (SELECT ops_brand_id FROM at1)
UNION ALL
SELECT o.ops_brand_id, 'removed', o.brand_hist_id, NULL, o.brand_id, o.brand_name, o.ups_account_number, o.deleted_at, o.short_code, o.round_msrp, o.show_brand_code, o.ops_admin_vendor_id, o.archived_at
FROM at1 o WHERE o.ops_brand_id NOT IN (SELECT ops_brand_id FROM at2)
UNION ALL
SELECT n.ops_brand_id, 'changed', o.brand_hist_id, n.brand_hist_id, n.brand_id, n.brand_name, n.ups_account_number, n.deleted_at, n.short_code, n.round_msrp, n.show_brand_code, n.ops_admin_vendor_id, n.archived_at
FROM at1 o JOIN at2 n USING (ops_brand_id) WHERE o.state IS DISTINCT FROM n.state
