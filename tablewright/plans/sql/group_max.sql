-- Per parcel, the largest sale id and the largest logerror, taken independently.
SELECT parcelid, max(id) AS id, max(CASE WHEN isnan(logerror) THEN NULL ELSE logerror END) AS logerror FROM parcel_sales GROUP BY parcelid
