-- The reviews of the echo family.
-- uses: device_family_extracts
SELECT * EXCLUDE (family) FROM device_family_extracts WHERE family = 'echo'
