-- An expression: the instant of the ISO date-time in column time_text, UTC if it has no offset.
try_cast(
    {{iso_wall_time}}::VARCHAR || coalesce(nullif(regexp_extract(time_text[17:], '[+-].*'), ''), 'Z')
    AS TIMESTAMPTZ
)
