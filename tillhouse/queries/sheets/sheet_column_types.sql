FROM sheet_columns
