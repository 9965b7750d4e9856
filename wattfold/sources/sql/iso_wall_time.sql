-- An expression: the wall time of the ISO date-time in column time_text, null if it is none.
CASE WHEN regexp_full_match(
    time_text,
    '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?'
) THEN try_cast(regexp_extract(time_text, '^.{16}[:.\d]*') AS TIMESTAMP) END
