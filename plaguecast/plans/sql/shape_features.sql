-- uses: spine=label_spine, snapshots=load_shape_snapshots
-- Snapshot of the target year, else the latest earlier one, by as-of join.
SELECT s.lot_key, s.target_rainy_year,
       h.shape_year AS spatial_shape_year, h.centroid_lon AS spatial_centroid_lon,
       h.centroid_lat AS spatial_centroid_lat, h.area_ha_dissolved AS spatial_area_ha_dissolved,
       h.perimeter_m_dissolved AS spatial_perimeter_m_dissolved,
       h.geometry_valid AS spatial_geometry_valid, h.geometry_empty AS spatial_geometry_empty,
       h.shape_year IS NOT NULL AS spatial_has_record
FROM spine s
ASOF LEFT JOIN snapshots h
  ON h.environmental_lot_key = s.lot_key AND h.shape_year <= s.target_rainy_year
