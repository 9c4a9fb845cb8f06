-- The five sale rows with the smallest id.
SELECT * FROM parcel_sales ORDER BY id LIMIT 5
