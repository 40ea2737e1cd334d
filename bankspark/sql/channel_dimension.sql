-- The fixed channel lookup.
SELECT channel_key::BIGINT AS channel_key, channel_name, channel_type, is_self_service, is_assisted, availability_hours
FROM (VALUES (1, 'ATM', 'Physical', true, false, '24/7'),
       (2, 'Online', 'Digital', true, false, '24/7'),
       (3, 'Mobile', 'Digital', true, false, '24/7'),
       (4, 'Branch', 'Physical', false, true, 'Business Hours'),
       (5, 'Phone', 'Voice', false, true, 'Extended Hours'),
       (6, 'Call Center', 'Voice', false, true, '24/7')) v(channel_key, channel_name, channel_type, is_self_service, is_assisted, availability_hours)
