-- The reviews of the fire_tv_stick family.
-- uses: device_family_extracts
SELECT * EXCLUDE (family) FROM device_family_extracts WHERE family = 'fire_tv_stick'
