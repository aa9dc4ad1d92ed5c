-- Nearby users who never wrote to each other.
SELECT * FROM {nearby_pairs} nearby ANTI JOIN {contact_pairs} contacts USING (user_left, user_right)
