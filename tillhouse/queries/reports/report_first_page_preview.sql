SELECT object_key, modified_at, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(page_text, chr(10))[:35] AS lines FROM report_pages WHERE page_no = 0)
