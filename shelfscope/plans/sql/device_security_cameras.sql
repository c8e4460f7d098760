-- The reviews of the security_cameras family.
-- uses: device_family_extracts
SELECT * EXCLUDE (family) FROM device_family_extracts WHERE family = 'security_cameras'
