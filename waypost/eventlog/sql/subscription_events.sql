-- The events of one exact type.
SELECT event_id, user_id, time_utc, channel_id FROM {distinct_events} WHERE event_type = 'subscription'
