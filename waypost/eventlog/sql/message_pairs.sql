-- Each direct message under the key of its conversation.
SELECT event_id, user_left, user_right FROM {direct_messages}
