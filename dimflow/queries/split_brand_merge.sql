-- split_brand_merge: see the query of the same name.
SELECT coalesce(first_id, brand_id) AS brand_id, ops_brand_id, brand_name, ups_account_number, deleted_at, short_code,
       round_msrp, show_brand_code, ops_admin_vendor_id, dw_batch_id, created_at, updated_at, archived_at
FROM brand_current LEFT JOIN (SELECT ops_brand_id, min(brand_hist_id) AS first_id FROM brand_history GROUP BY 1) USING (ops_brand_id)
QUALIFY row_number() OVER (PARTITION BY ops_brand_id ORDER BY dw_batch_id DESC, updated_at DESC NULLS LAST, brand_id DESC) = 1
