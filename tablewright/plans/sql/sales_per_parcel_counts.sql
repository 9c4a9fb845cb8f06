-- Number of parcels per count of distinct sales.
SELECT n_sales, count(*) AS n_parcels
  FROM (SELECT parcelid, count(DISTINCT id) AS n_sales FROM parcel_sales GROUP BY parcelid)
 GROUP BY n_sales
