-- Licence types outside the lookup, NULL as its own value.
SELECT licence_type_label, count(*) AS licences FROM {{licences_clean}} x
WHERE NOT coalesce(licence_type_label IN ('Subscription', 'Maintenance', 'Support Plan', 'Term Licence', 'Floating',
                                          'Legacy Bundle', 'Perpetual', 'Trial'), false)
GROUP BY 1
