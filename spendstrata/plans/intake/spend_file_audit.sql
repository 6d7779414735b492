SELECT file_name, header_ok, count(outcome) AS n_data_lines,
       count(*) FILTER (outcome = 'bad_header') AS n_bad_header,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'missing') AS n_missing,
       count(*) FILTER (outcome = 'negative') AS n_negative,
       count(*) FILTER (outcome = 'accepted') AS n_accepted
FROM export_files LEFT JOIN judged_lines USING (file_name)
GROUP BY file_name, header_ok
