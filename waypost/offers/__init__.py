"""Match partner offers to users and events by circular geofence and validity period."""
