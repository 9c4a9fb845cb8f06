-- County name and 0/1 indicators for Orange and Ventura.
SELECT parcelid, fips, county,
       CAST(CASE WHEN county = 'Orange' THEN 1 ELSE 0 END AS INTEGER) AS "Orange",
       CAST(CASE WHEN county = 'Ventura' THEN 1 ELSE 0 END AS INTEGER) AS "Ventura"
  FROM (SELECT parcelid, fips,
               CASE fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county
          FROM parcels)
