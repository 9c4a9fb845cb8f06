-- Parcels of land uses 261, 263, 264 and 275.
SELECT * FROM parcels WHERE propertylandusetypeid IN (261, 263, 264, 275)
