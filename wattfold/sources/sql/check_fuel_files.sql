SELECT pull_id, count(line_no) AS usable_lines,
       len(string_split(regexp_replace(body, '\n$', ''), chr(10))) - 1 - usable_lines AS dropped_lines,
       if(usable_lines > 0, min(lines.wind_column), [h FOR h IN header IF h ILIKE '%wind%'][1]) AS wind_column,
       if(usable_lines > 0, min(lines.solar_column), [h FOR h IN header IF h ILIKE '%solar%'][1])
           AS solar_column
FROM (SELECT *, string_split(regexp_extract(body, '^[^\r\n]*'), ',') AS header FROM fuel_feed)
LEFT JOIN {{read_fuel_feed}} AS lines USING (pull_id)
GROUP BY pull_id, body, header
