"""Event geolocation: assign each event a city and local time, and impute missing coordinates."""
