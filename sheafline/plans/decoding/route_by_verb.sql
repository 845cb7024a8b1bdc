SELECT DISTINCT
    response_id,
    harvest_id,
    set_spec,
    page_seq,
    verb,
    if(verb = 'ListSets', 'sets', 'records') AS route
FROM responses
