-- The usable data lines of each fuel-mix file, as cells beside the file's header.
WITH files AS (
    SELECT pull_id, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM fuel_feed
), lines AS (
    SELECT pull_id, string_split(lines[1], ',') AS header,
           string_split(unnest(lines), ',') AS cells, generate_subscripts(lines, 1) AS line_no
    FROM files
), timed AS (
    SELECT *, cells[list_position(header, 'Time')] AS time_text
    FROM lines
    WHERE line_no > 1 AND len(cells) = len(header)
)
SELECT pull_id, line_no::INT AS line_no, {{iso_instant}} AS ts, header, cells
FROM timed
WHERE ts IS NOT NULL
