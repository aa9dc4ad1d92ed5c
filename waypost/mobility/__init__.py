"""User mobility between cities: stays, home cities, trips and the user profile mart."""
