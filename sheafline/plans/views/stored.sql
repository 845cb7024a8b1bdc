-- The paper store with its times as plain UTC timestamps.
SELECT * REPLACE (
    [
        CASE WHEN v IS NOT NULL THEN {
            version_num: v.version_num,
            submission_date: make_timestamp(epoch_us(v.submission_date))
        } END
        FOR v IN versions
    ] AS versions
)
FROM stored_papers
