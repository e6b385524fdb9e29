-- batch_change_summary: see the query of the same name.
WITH d AS (SELECT DISTINCT * FROM brand_changes),
s AS (SELECT dw_id, id, dw_batch_id, lower(trim(name, ' ')) AS brand_name, ups_account_number AS ups_account_number, deleted_at AS deleted_at, short_code AS short_code, round_msrp AS round_msrp, show_brand_code AS show_brand_code, admin_vendor_id AS ops_admin_vendor_id, archived_at AS archived_at FROM d),
p AS (SELECT *, lag(dw_id) OVER w AS p_id, lag(brand_name) OVER w AS p_brand_name, lag(ups_account_number) OVER w AS p_ups_account_number, lag(deleted_at) OVER w AS p_deleted_at, lag(short_code) OVER w AS p_short_code, lag(round_msrp) OVER w AS p_round_msrp, lag(show_brand_code) OVER w AS p_show_brand_code, lag(ops_admin_vendor_id) OVER w AS p_ops_admin_vendor_id, lag(archived_at) OVER w AS p_archived_at
      FROM s WINDOW w AS (PARTITION BY id ORDER BY dw_id)),
rep AS (SELECT dw_batch_id, count(*) FILTER (WHERE p_id IS NOT NULL AND p_brand_name IS NOT DISTINCT FROM brand_name AND p_ups_account_number IS NOT DISTINCT FROM ups_account_number AND p_deleted_at IS NOT DISTINCT FROM deleted_at AND p_short_code IS NOT DISTINCT FROM short_code AND p_round_msrp IS NOT DISTINCT FROM round_msrp AND p_show_brand_code IS NOT DISTINCT FROM show_brand_code AND p_ops_admin_vendor_id IS NOT DISTINCT FROM ops_admin_vendor_id AND p_archived_at IS NOT DISTINCT FROM archived_at) AS repeat_rows,
               count(*) AS distinct_rows FROM p GROUP BY 1),
raw AS (SELECT dw_batch_id, count(*) AS raw_rows, count(DISTINCT id) AS brands FROM brand_changes GROUP BY 1)
SELECT raw.dw_batch_id, raw_rows, distinct_rows, brands, repeat_rows FROM raw JOIN rep USING (dw_batch_id)
