with lines as (select unnest(erp_sale_order_lines) from erp_records where erp_sale_order_lines is not null),
partners as (select unnest(erp_partners) from erp_records where erp_partners is not null)
select l.sale_order_line_id, l.sale_order_id, o.name as sale_order_name, o.state as sale_order_state,
       case when c.is_company or c.parent_partner_id is null then c.partner_id else c.parent_partner_id end as customer_organization_id,
       l.product_id, p.product_code, p.product_name,
       coalesce(p.product_type = 'consu' and not regexp_matches(lower(coalesce(p.category_full_path, '')), 'licen|service'), false) as is_physical_good,
       l.qty_ordered, l.qty_delivered, l.price_unit, l.discount as discount_percent
from lines l
join erp_sale_orders o on o.sale_order_id = l.sale_order_id and o._dlt_deleted_at is null and o.company_id is distinct from 8
left join partners c on c.partner_id = o.partner_id and c._dlt_deleted_at is null
left join {{erp_products_clean}} p on p.product_id = l.product_id
where l._dlt_deleted_at is null and l.display_type is null
