-- Frequency of each exact zoning description.
SELECT propertyzoningdesc AS value, count(*) AS n FROM parcels WHERE propertyzoningdesc IS NOT NULL GROUP BY propertyzoningdesc ORDER BY n DESC, value
