-- Every sale row matched to its parcel record.
SELECT p.*, s.logerror, s.transactiondate FROM parcels p JOIN parcel_sales s ON p.parcelid = s.parcelid
