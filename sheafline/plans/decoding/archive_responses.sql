SELECT harvest_id, verb, count(*) AS n_responses, sum(strlen(body))::BIGINT AS body_bytes
FROM (SELECT DISTINCT response_id, harvest_id, verb, body FROM responses)
GROUP BY harvest_id, verb
