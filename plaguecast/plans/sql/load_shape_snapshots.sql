-- Slim shape snapshot: 13 columns, empty text as null, unkeyable rows dropped.
SELECT * FROM (
    SELECT shape_year, nullif(mill_code, '') AS mill_code, nullif(mill_name, '') AS mill_name,
           nullif(environmental_lot_key, '') AS environmental_lot_key,
           nullif(productivity_lot_key, '') AS productivity_lot_key,
           centroid_lon, centroid_lat, area_ha, area_ha_dissolved, perimeter_m,
           perimeter_m_dissolved, geometry_valid, geometry_empty
    FROM lot_shapes)
WHERE environmental_lot_key IS NOT NULL AND environmental_lot_key <> 'nan-nan'
