-- The reviews of the fire_tablets family.
-- uses: device_family_extracts
SELECT * EXCLUDE (family) FROM device_family_extracts WHERE family = 'fire_tablets'
