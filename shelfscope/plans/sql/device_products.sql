-- The devices with the families that their titles fall into.
-- uses: clean_products
SELECT asin, title, price, list_sort([family FOR family IN [
           if(contains(title, 'Echo'), 'echo', NULL),
           if(contains(title, 'Fire TV Stick'), 'fire_tv_stick', NULL),
           if(contains(title, 'Fire TV') AND NOT contains(title, 'Fire TV Stick'), 'fire_tv', NULL),
           if(contains(title, 'Fire HD') OR contains(title, 'Fire Tablet'), 'fire_tablets', NULL),
           if(contains(title, 'Security'), 'security_cameras', NULL),
           if(contains(title, 'Amazon Tap'), 'tap', NULL),
           if(contains(title, 'E-reader') OR contains(title, 'E Ink Display')
              OR contains(title, 'Wireless Reading Device') OR contains(title, 'Kindle Voyage')
              OR contains(title, 'Kindle Paperwhite') OR contains(title, 'Kindle Oasis'),
              'kindle', NULL)
       ] IF family IS NOT NULL]) AS families
FROM clean_products
WHERE main_cat = 'Amazon Devices' AND brand = 'Amazon'
