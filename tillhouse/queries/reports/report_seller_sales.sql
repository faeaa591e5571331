SELECT object_key, modified_at, page_no, line_no, vendedor, fields.*, filial FROM report_sales
