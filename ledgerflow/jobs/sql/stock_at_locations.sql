with quants as (select unnest(erp_quants) from erp_records where erp_quants is not null)
select q.quant_id, q.product_id, q.location_id, q.lot_id, p.product_code, p.product_name, l.location_usage, l.is_main_warehouse,
       q.quantity, q.reserved_quantity, q.quantity - coalesce(q.reserved_quantity, 0) as available_quantity
from quants q
left join {{stock_locations_flagged}} l on l.location_id = q.location_id
left join {{erp_products_clean}} p on p.product_id = q.product_id
where q._dlt_deleted_at is null and q.quantity is not null and q.company_id is distinct from 8
