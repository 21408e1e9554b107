-- Per six-column key (NULLs grouped together): latest load; label and run from the latest load.
SELECT from_object_type, from_object_id, to_object_type, to_object_id, association_category, association_type_id,
       arg_max(association_label, (loaded_at, run_id, association_label)) AS association_label,
       arg_max(run_id, (loaded_at, run_id, association_label)) AS run_id,
       max(loaded_at) AS loaded_at, NULL::TIMESTAMP AS deleted_at
FROM {{crm_edge_flatten}} e
GROUP BY ALL
