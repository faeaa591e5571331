"""A sales data lake for retail chains that turns raw workbooks and printed reports into Parquet history."""
