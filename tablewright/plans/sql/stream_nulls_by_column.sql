-- Missing count and share per column of the delivered sales rows.
SELECT 'id' AS column_name, count_if(id IS NULL) AS num_rows_missing, CAST(count_if(id IS NULL) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcel_sales
UNION ALL
SELECT 'parcelid' AS column_name, count_if(parcelid IS NULL), CAST(count_if(parcelid IS NULL) AS DOUBLE) / count(*) FROM parcel_sales
UNION ALL
SELECT 'logerror' AS column_name, count_if(logerror IS NULL OR isnan(logerror)), CAST(count_if(logerror IS NULL OR isnan(logerror)) AS DOUBLE) / count(*) FROM parcel_sales
UNION ALL
SELECT 'transactiondate' AS column_name, count_if(transactiondate IS NULL), CAST(count_if(transactiondate IS NULL) AS DOUBLE) / count(*) FROM parcel_sales
