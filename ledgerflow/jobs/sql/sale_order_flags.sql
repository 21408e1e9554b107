-- Live orders with flags; CRM status trimmed and lower-cased.
SELECT sale_order_id, name AS sale_order_name, partner_id, company_id, state, cleared_date, pickup_date,
       legacy_shipment_ids, state IN ('sale', 'done') AS is_confirmed, state = 'cancel' AS is_cancelled,
       coalesce(contains(legacy_shipment_ids, ','), false) AS is_merged_order,
       partner_id IN (1, 2, 3) AS is_intercompany_customer,
       coalesce(starts_with(lower(trim(shipment_status)), 'shipped'), false) AS is_shipped_in_crm,
       coalesce(starts_with(lower(trim(shipment_status)), 'canceled'), false) AS is_canceled_in_crm
FROM erp_sale_orders WHERE _dlt_deleted_at IS NULL
