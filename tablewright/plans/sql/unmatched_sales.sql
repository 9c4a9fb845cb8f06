-- Distinct sales naming a parcel that is not on record.
SELECT DISTINCT s.id, s.parcelid, s.logerror, s.transactiondate
  FROM parcel_sales s WHERE NOT EXISTS (SELECT 1 FROM parcels p WHERE p.parcelid = s.parcelid)
