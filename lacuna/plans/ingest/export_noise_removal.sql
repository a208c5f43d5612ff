SELECT line_no, line_text
FROM rollup_lines
WHERE NOT regexp_matches(line_text, 'JAVA_TOOL_OPTIONS|parquet\.hadoop|WARN:|:WARN')
