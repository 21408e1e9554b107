-- Every location; main warehouse = internal usage under the '1/7/' path prefix.
SELECT location_id, complete_name AS location_full_path, parent_path, usage AS location_usage, company_id,
       active AS is_active, coalesce(usage = 'internal' AND starts_with(parent_path, '1/7/'), false) AS is_main_warehouse
FROM erp_locations
