-- Row and column counts of the parcel records.
SELECT count(*) AS n_rows, CAST(34 AS INTEGER) AS n_columns FROM parcels
