SELECT object_key, modified_at, page_no, line_no, fields.* FROM report_lines WHERE is_sale
