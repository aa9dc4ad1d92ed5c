-- Users of whom either wrote to the other.
SELECT DISTINCT user_left, user_right FROM {direct_messages}
