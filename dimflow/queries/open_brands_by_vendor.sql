-- open_brands_by_vendor: see the query of the same name.
SELECT ops_admin_vendor_id, count(DISTINCT ops_brand_id) AS brands,
       count(DISTINCT CASE WHEN deleted_at IS NOT NULL THEN ops_brand_id END) AS deleted
FROM brand_history WHERE to_time = TIMESTAMP '3000-01-01 00:00:00' GROUP BY ops_admin_vendor_id
