SELECT parcelid, p.id AS record_id, coalesce(n_sales, 0) AS n_sales, first_sale, last_sale, mean_logerror
FROM parcels p FULL JOIN (
    SELECT parcelid, count(*) AS n_sales, min(transactiondate) AS first_sale, max(transactiondate) AS last_sale,
           avg(logerror) AS mean_logerror
    FROM (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM parcel_sales) GROUP BY parcelid
) s USING (parcelid)
