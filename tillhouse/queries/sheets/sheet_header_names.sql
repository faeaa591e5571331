FROM sheet_headers
