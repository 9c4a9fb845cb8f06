-- Each parcel's latest sale: a null date counts as latest, ties go to the larger id.
SELECT parcelid, id, logerror, transactiondate
  FROM (SELECT *, row_number() OVER (PARTITION BY parcelid
                 ORDER BY (transactiondate IS NULL) DESC, transactiondate DESC, id DESC) AS rn
          FROM (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM parcel_sales))
 WHERE rn = 1
