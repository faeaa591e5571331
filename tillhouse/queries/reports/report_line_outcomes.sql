SELECT object_key, modified_at, page_no, line_no, outcome, awaiting, vendedor FROM classified_lines
