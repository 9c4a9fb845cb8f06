-- Floor-area statistics per land-use code with its description.
SELECT d.propertylandusetypeid, l.propertylandusedesc, count, mean, std, min, p25, p50, p75, max
  FROM (SELECT propertylandusetypeid, 'calculatedfinishedsquarefeet' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT propertylandusetypeid, (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS v FROM parcels WHERE propertylandusetypeid IS NOT NULL) GROUP BY propertylandusetypeid) d
  LEFT JOIN propertylandusetype l ON d.propertylandusetypeid = l.propertylandusetypeid
