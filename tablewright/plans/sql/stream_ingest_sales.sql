-- The feed read as a stream, repeated deliveries removed.
SELECT DISTINCT id, parcelid, logerror, transactiondate FROM parcel_sales
