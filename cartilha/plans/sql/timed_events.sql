-- uses: parse_event_messages
-- Every event, with its event time as a UTC timestamp.
SELECT * REPLACE (
    CASE
        WHEN NOT regexp_matches(timestamp_evento, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d')
        THEN NULL
        WHEN regexp_full_match(timestamp_evento[20:], '(\.\d{1,9})?')
        THEN try_cast(timestamp_evento AS TIMESTAMP)
        WHEN regexp_full_match(timestamp_evento[20:], '(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(timestamp_evento AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS timestamp_evento
)
FROM parse_event_messages
