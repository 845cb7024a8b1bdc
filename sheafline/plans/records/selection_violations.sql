-- uses: deliveries, runs
WITH checked AS (
    SELECT
        delivery_id,
        harvest_id,
        set_spec,
        list_bool_or([starts_with(spec || ':', set_spec || ':') FOR spec IN set_specs]) IS NOT TRUE
            AS outside_set,
        stamp_day < from_day AS before_from,
        stamp_day > until_day AS after_until
    FROM deliveries LEFT JOIN runs USING (harvest_id)
)
SELECT delivery_id, finding, harvest_id, set_spec
FROM (UNPIVOT checked ON outside_set, before_from, after_until INTO NAME finding VALUE found)
WHERE found
