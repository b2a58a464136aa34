WITH split AS (
    SELECT file_name, line_no, trim(line, ' ') = '' AS blank,
        ends_with(file_name, '.csv') AND NOT contains(file_name, '/') AS accepted,
        regexp_extract_all('|' || line, '\|("(?:\\"|[^"])*"|[^|]*)', 1) AS fields,
        min(line_no) OVER (PARTITION BY file_name) AS header_no
    FROM landing_lines
),
headers AS (
    SELECT file_name, accepted,
        [if(regexp_full_match(f, '".*"'), replace(f[2:-2], '\"', '"'), f) FOR f IN fields] AS names,
        string_split(
            'ssn cc_num first last gender street city state zip lat long city_pop job dob acct_num '
            || 'profile trans_num trans_date trans_time unix_time category amt is_fraud merchant '
            || 'merch_lat merch_long', ' '
        ) AS expected
    FROM split WHERE line_no = header_no
),
findings AS (
    SELECT h.file_name, count(s.line_no) AS data_lines,
        count(*) FILTER (len(fields) < len(names)) AS short_lines,
        count(*) FILTER (len(fields) > len(names)) AS long_lines,
        array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ',') AS missing_columns,
        array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN expected])), ',')
            AS unknown_columns
    FROM headers h
    LEFT JOIN split s ON s.file_name = h.file_name AND line_no > header_no AND NOT blank
    WHERE h.accepted
    GROUP BY h.file_name, names, expected
)
SELECT file_name, accepted, findings.* EXCLUDE (file_name)
FROM headers LEFT JOIN findings USING (file_name)
