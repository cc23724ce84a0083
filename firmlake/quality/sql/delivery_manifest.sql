SELECT file_name, ${dataset_of_file} AS dataset, count(*) AS line_count,
    count(*) FILTER (octet_length(raw_bytes) = 0) AS empty_lines,
    sum(octet_length(raw_bytes))::BIGINT AS byte_count, max(octet_length(raw_bytes)) AS longest_line
FROM (FROM delivery_lines UNION ALL FROM delivery_list_lines)
GROUP BY file_name
