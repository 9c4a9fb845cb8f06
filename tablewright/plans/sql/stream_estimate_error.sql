SELECT CASE fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county,
       date_trunc('month', transactiondate)::DATE AS month, count(*) AS n_sales,
       avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror
FROM (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM parcel_sales) LEFT JOIN parcels p USING (parcelid)
GROUP BY ALL
