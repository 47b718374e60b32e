-- Latest registry record per venue identity: names trimmed, inner white space
-- collapsed and lower-cased; a missing city is the empty key.
SELECT name_key, city_key, record_id, venue_name, city, state, country, capacity, pitch, flood_light,
       established_dt, playing_area, other_sports, curator, latitude, longitude, updated_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY name_key, city_key ORDER BY updated_ts DESC, record_id DESC) AS rn
  FROM (
    SELECT *,
      coalesce(lower(regexp_replace(regexp_replace(venue_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS name_key,
      coalesce(lower(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS city_key
    FROM venue_registry
  ) AS keyed
) AS ranked
WHERE rn = 1
