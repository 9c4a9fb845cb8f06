-- Parcels by build year, missing years last, ties by parcelid.
SELECT * FROM parcels ORDER BY (yearbuilt IS NULL OR isnan(yearbuilt)), CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END, parcelid
