-- The sales feed with repeated deliveries removed.
SELECT DISTINCT id, parcelid, logerror, transactiondate FROM parcel_sales
