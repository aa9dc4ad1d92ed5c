-- The friend rule.
SELECT * FROM {channel_pairs} candidates ANTI JOIN {contact_pairs} contacts USING (user_left, user_right)
