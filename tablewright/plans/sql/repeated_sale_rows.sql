-- Sales delivered more than once, with copy counts.
SELECT id, any_value(parcelid) AS parcelid, any_value(transactiondate) AS transactiondate, count(*) AS n_copies
  FROM parcel_sales GROUP BY id HAVING count(*) > 1
