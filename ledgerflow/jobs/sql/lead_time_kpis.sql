-- Per pickup month indicators over valid rows.
SELECT pickup_month, count(*) AS orders, count(cleared_date) AS with_clearance,
       count(cleared_date) / count(*) AS clearance_coverage, count(*) FILTER (WHERE has_valid_lead_time) AS valid,
       CASE WHEN count(*) FILTER (WHERE has_valid_lead_time) > 0 THEN
         count(*) FILTER (WHERE is_within_7_days) / count(*) FILTER (WHERE has_valid_lead_time) END AS share_within_7,
       CASE WHEN count(*) FILTER (WHERE has_valid_lead_time) > 0 THEN
         count(*) FILTER (WHERE is_within_14_days) / count(*) FILTER (WHERE has_valid_lead_time) END AS share_within_14,
       median(lead_time_days) FILTER (WHERE has_valid_lead_time)::DOUBLE AS median_lead_time_days,
       avg(lead_time_days) FILTER (WHERE has_valid_lead_time) AS mean_lead_time_days
FROM {{shipment_lead_times}} t
GROUP BY 1
