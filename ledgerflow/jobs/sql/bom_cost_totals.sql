-- Cost totals per root and week.
SELECT snapshot_week, root_product_id, sum(avco_cost_chf) AS avco_total, sum(vendor_cost_chf) AS vendor_total,
       count(*) AS leaves, count(price_flags) AS flagged_leaves,
       CASE WHEN sum(avco_cost_chf) <> 0 THEN sum(vendor_cost_chf) / sum(avco_cost_chf) END AS vendor_vs_avco
FROM {{bom_material_costs}} c
GROUP BY 1, 2
