-- One row per association type; an empty list gives one 'unknown' row; rows without a target id are left out.
SELECT run_id, loaded_at, from_object_type, from_object_id, to_object_type, to_object_id,
       t.category AS association_category, t.type_id AS association_type_id, t.label AS association_label
FROM (
  SELECT *, unnest(CASE WHEN coalesce(len(association_types), 0) = 0
                        THEN [{'category': NULL::VARCHAR, 'type_id': 'unknown', 'label': NULL::VARCHAR}]
                        ELSE association_types END) AS t
  FROM crm_edge_pages WHERE to_object_id IS NOT NULL)
