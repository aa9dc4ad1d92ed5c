"""User relationships based on channels, messages and proximity, and the friend recommendations derived from them."""
