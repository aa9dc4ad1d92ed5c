-- What the stored table of positions holds.
SELECT * FROM {last_positions}
