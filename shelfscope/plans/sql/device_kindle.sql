-- The reviews of the kindle family.
-- uses: device_family_extracts
SELECT * EXCLUDE (family) FROM device_family_extracts WHERE family = 'kindle'
