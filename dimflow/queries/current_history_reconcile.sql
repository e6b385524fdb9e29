-- current_history_reconcile: see the query of the same name.
WITH o AS (SELECT * FROM brand_history WHERE to_time = TIMESTAMP '3000-01-01 00:00:00'),
ids AS (SELECT brand_id FROM brand_current UNION SELECT brand_id FROM brand_history),
r AS (SELECT i.brand_id,
        EXISTS (SELECT 1 FROM brand_current c WHERE c.brand_id = i.brand_id) AS has_cur,
        EXISTS (SELECT 1 FROM brand_history h WHERE h.brand_id = i.brand_id) AS has_hist,
        EXISTS (SELECT 1 FROM o WHERE o.brand_id = i.brand_id) AS has_open,
        EXISTS (SELECT 1 FROM brand_current c JOIN o ON o.brand_id = c.brand_id
                WHERE c.brand_id = i.brand_id AND c.ops_brand_id IS NOT DISTINCT FROM o.ops_brand_id AND c.brand_name IS NOT DISTINCT FROM o.brand_name AND c.ups_account_number IS NOT DISTINCT FROM o.ups_account_number AND c.deleted_at IS NOT DISTINCT FROM o.deleted_at AND c.short_code IS NOT DISTINCT FROM o.short_code AND c.round_msrp IS NOT DISTINCT FROM o.round_msrp AND c.show_brand_code IS NOT DISTINCT FROM o.show_brand_code AND c.ops_admin_vendor_id IS NOT DISTINCT FROM o.ops_admin_vendor_id AND c.dw_batch_id IS NOT DISTINCT FROM o.dw_batch_id AND c.created_at IS NOT DISTINCT FROM o.created_at AND c.updated_at IS NOT DISTINCT FROM o.updated_at AND c.archived_at IS NOT DISTINCT FROM o.archived_at) AS same,
        (SELECT min(ops_brand_id) FROM brand_current c WHERE c.brand_id = i.brand_id) AS cur_nk,
        (SELECT min(ops_brand_id) FROM o WHERE o.brand_id = i.brand_id) AS open_nk
      FROM ids i)
SELECT brand_id, CAST(coalesce(cur_nk, open_nk) AS INTEGER) AS ops_brand_id,
       CASE WHEN has_cur AND NOT has_hist THEN 'no_history'
            WHEN NOT has_cur AND has_open THEN 'missing_current'
            WHEN has_cur AND NOT has_open THEN 'not_open'
            WHEN has_cur AND NOT same THEN 'differs' END AS issue
FROM r WHERE issue IS NOT NULL
