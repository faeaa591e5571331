FROM seller_rows WHERE extracted_at IS NULL
