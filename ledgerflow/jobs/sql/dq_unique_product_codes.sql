SELECT default_code, count(*) AS rows FROM erp_products WHERE _dlt_deleted_at IS NULL AND default_code IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
