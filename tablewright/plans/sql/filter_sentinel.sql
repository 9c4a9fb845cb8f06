-- Parcels whose coordinates are present and not zero.
SELECT * FROM parcels
 WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND latitude <> 0
   AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude <> 0
