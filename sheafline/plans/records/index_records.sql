-- uses: deliveries
SELECT set_spec, count(*) AS n_deliveries, min(stamp_day) AS first_day, max(stamp_day) AS last_day
FROM (
    SELECT DISTINCT delivery_id, stamp_day, array_to_string(parts[1:depth], ':') AS set_spec
    FROM (
        SELECT *, unnest(generate_series(1, len(parts))) AS depth
        FROM (
            SELECT delivery_id, stamp_day, string_split(unnest(set_specs), ':') AS parts
            FROM deliveries)))
GROUP BY set_spec
